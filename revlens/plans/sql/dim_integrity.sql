-- One-row integrity check of the product dimension.
SELECT count(*) AS product_rows, count(DISTINCT parent_asin) AS distinct_parent_asins,
  count(*) FILTER (WHERE parent_asin IS NULL OR parent_asin = '') AS missing_parent_asin,
  count(*) FILTER (WHERE product_title IS NULL OR product_title = '') AS missing_product_title,
  count(*) FILTER (WHERE main_category IS NULL OR main_category = '') AS missing_main_category,
  count(*) FILTER (WHERE price_status = 'valid') AS valid_price_rows,
  count(*) FILTER (WHERE price_status = 'missing') AS missing_price_rows,
  count(*) FILTER (WHERE price_status = 'invalid') AS invalid_price_rows,
  count(*) FILTER (WHERE price < 0) AS negative_price_rows
FROM {{dim_product_build}}
