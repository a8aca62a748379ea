-- Repeated product records among those reviews name, and repeats that differ from the first copy.
WITH m AS (
  SELECT p.*, row_number() OVER (PARTITION BY p.parent_asin ORDER BY shard, shard_row) AS rk
  FROM raw_products p WHERE p.parent_asin IN (SELECT parent_asin FROM {{review_keys}} WHERE parent_asin IS NOT NULL)
), v AS (
  SELECT parent_asin, rk, to_json(struct_pack(title, main_category, store, price,
      average_rating := CASE WHEN isfinite(average_rating) THEN average_rating END, rating_number,
      features, description, categories, images, videos,
      details := list_sort(map_entries(details)), bought_together)) AS body
  FROM m
)
SELECT (SELECT count(*) FROM raw_products) AS source_rows, count(*) AS matched_rows,
  count(*) FILTER (WHERE v.rk > 1) AS duplicate_keys,
  count(*) FILTER (WHERE v.rk > 1 AND v.body <> f.body) AS conflicting_duplicates
FROM v JOIN v f ON f.parent_asin = v.parent_asin AND f.rk = 1
