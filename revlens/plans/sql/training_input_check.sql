-- Per split of the training extract (all three kept): counts and whether the split can train.
WITH t AS (SELECT * FROM {{model_training_extract}}),
s AS (SELECT * FROM (VALUES ('train'), ('validation'), ('test')) v(split_name)),
g AS (
  SELECT split_name, count(*) AS rows,
    count(*) FILTER (WHERE review_text IS NULL OR length(regexp_replace(review_text, '^[\s\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '')) = 0) AS blank_text_rows,
    count(*) FILTER (WHERE low_rating IS NULL OR low_rating NOT IN (0, 1)) AS bad_label_rows,
    count(*) FILTER (WHERE low_rating = 1) AS positive_rows, count(*) FILTER (WHERE low_rating = 0) AS negative_rows
  FROM t GROUP BY split_name
)
SELECT s.split_name, coalesce(rows, 0) AS rows, coalesce(blank_text_rows, 0) AS blank_text_rows,
  coalesce(bad_label_rows, 0) AS bad_label_rows, coalesce(positive_rows, 0) AS positive_rows,
  coalesce(negative_rows, 0) AS negative_rows,
  coalesce(rows, 0) >= 1 AND coalesce(blank_text_rows, 0) = 0 AND coalesce(bad_label_rows, 0) = 0
    AND coalesce(positive_rows, 0) > 0 AND coalesce(negative_rows, 0) > 0 AS passes
FROM s LEFT JOIN g USING (split_name)
