-- The reviewed-product subset: first copy in scan order of each product a trimmed review key names.
SELECT * EXCLUDE (shard, shard_row, rk) FROM (
  SELECT *, row_number() OVER (PARTITION BY parent_asin ORDER BY shard, shard_row) AS rk FROM raw_products
  WHERE parent_asin IN (SELECT parent_asin FROM {{review_keys}} WHERE parent_asin IS NOT NULL)
) WHERE rk = 1
