-- Trimmed review keys equal to no raw product key.
SELECT DISTINCT parent_asin FROM {{review_keys}}
WHERE parent_asin IS NOT NULL AND parent_asin NOT IN (SELECT parent_asin FROM raw_products)
