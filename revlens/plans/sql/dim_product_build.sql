-- Product dimension over raw_products (DuckDB): trimmed attributes, parsed
-- price and status, the first copy in scan order per trimmed key.
WITH typed AS (
  SELECT
    trim(parent_asin, ' ') AS parent_asin,
    trim(title, ' ') AS product_title,
    trim(main_category, ' ') AS main_category,
    CASE WHEN regexp_full_match(trim(price, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN try_cast(trim(price, ' ') AS DOUBLE) END AS price_value,
    price, average_rating, rating_number,
    trim(store, ' ') AS store, shard, shard_row
  FROM raw_products
)
SELECT parent_asin, product_title, main_category,
  CASE WHEN price IS NULL OR lower(trim(price, ' ')) IN ('', 'none', 'null', 'nan') THEN NULL
       WHEN isfinite(price_value) AND price_value >= 0 THEN price_value END AS price,
  CASE WHEN price IS NULL OR lower(trim(price, ' ')) IN ('', 'none', 'null', 'nan') THEN 'missing'
       WHEN isfinite(price_value) AND price_value >= 0 THEN 'valid' ELSE 'invalid' END AS price_status,
  average_rating, rating_number, store
FROM typed
WHERE length(parent_asin) > 0
QUALIFY row_number() OVER (PARTITION BY parent_asin ORDER BY shard, shard_row) = 1
