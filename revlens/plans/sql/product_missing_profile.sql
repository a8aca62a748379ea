-- Missing values per product field over the reviewed-product subset (14 rows, zeros kept).
WITH s AS (SELECT * FROM {{bronze_product_subset_rows}})
SELECT 'parent_asin' AS field, count(*) FILTER (WHERE (parent_asin IS NULL OR length(regexp_replace(parent_asin, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 0 OR lower(regexp_replace(parent_asin, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('none', 'null', 'nan'))) AS missing_count FROM s
UNION ALL
SELECT 'title' AS field, count(*) FILTER (WHERE (title IS NULL OR length(regexp_replace(title, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 0 OR lower(regexp_replace(title, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('none', 'null', 'nan'))) AS missing_count FROM s
UNION ALL
SELECT 'main_category' AS field, count(*) FILTER (WHERE (main_category IS NULL OR length(regexp_replace(main_category, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 0 OR lower(regexp_replace(main_category, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('none', 'null', 'nan'))) AS missing_count FROM s
UNION ALL
SELECT 'store' AS field, count(*) FILTER (WHERE (store IS NULL OR length(regexp_replace(store, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 0 OR lower(regexp_replace(store, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('none', 'null', 'nan'))) AS missing_count FROM s
UNION ALL
SELECT 'price' AS field, count(*) FILTER (WHERE (price IS NULL OR length(regexp_replace(price, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 0 OR lower(regexp_replace(price, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('none', 'null', 'nan'))) AS missing_count FROM s
UNION ALL
SELECT 'average_rating' AS field, count(*) FILTER (WHERE (average_rating IS NULL OR NOT isfinite(average_rating))) AS missing_count FROM s
UNION ALL
SELECT 'rating_number' AS field, count(*) FILTER (WHERE rating_number IS NULL) AS missing_count FROM s
UNION ALL
SELECT 'features' AS field, count(*) FILTER (WHERE (features IS NULL OR len(features) = 0)) AS missing_count FROM s
UNION ALL
SELECT 'description' AS field, count(*) FILTER (WHERE (description IS NULL OR len(description) = 0)) AS missing_count FROM s
UNION ALL
SELECT 'categories' AS field, count(*) FILTER (WHERE (categories IS NULL OR len(categories) = 0)) AS missing_count FROM s
UNION ALL
SELECT 'images' AS field, count(*) FILTER (WHERE (images IS NULL OR len(images) = 0)) AS missing_count FROM s
UNION ALL
SELECT 'videos' AS field, count(*) FILTER (WHERE (videos IS NULL OR len(videos) = 0)) AS missing_count FROM s
UNION ALL
SELECT 'details' AS field, count(*) FILTER (WHERE (details IS NULL OR cardinality(details) = 0)) AS missing_count FROM s
UNION ALL
SELECT 'bought_together' AS field, count(*) FILTER (WHERE (bought_together IS NULL OR len(bought_together) = 0)) AS missing_count FROM s
