-- One-row ingest report: inputs, independent rule rejects, duplicates and output statistics.
WITH r AS (SELECT * FROM {{review_rules}}),
f AS (SELECT * FROM {{fact_review_build}}),
i AS (
  SELECT count(*) AS input_rows, count(*) FILTER (WHERE is_valid) AS valid_rows_before_deduplication,
    count(*) FILTER (WHERE NOT valid_rating) AS invalid_rating_rows, count(*) FILTER (WHERE NOT has_text) AS empty_text_rows,
    count(*) FILTER (WHERE NOT has_parent_asin) AS missing_parent_asin_rows,
    count(*) FILTER (WHERE NOT has_user_id) AS missing_user_id_rows,
    count(*) FILTER (WHERE NOT valid_timestamp) AS invalid_timestamp_rows
  FROM r
), o AS (
  SELECT count(*) AS output_rows, count(*) FILTER (WHERE verified_purchase) AS vt, count(verified_purchase) AS vk,
    CAST(floor(median(text_length)) AS BIGINT) AS median_text_length,
    min(review_ts) AS min_review_ts, max(review_ts) AS max_review_ts FROM f
), h AS (
  SELECT map(list(k ORDER BY k), list(n ORDER BY k)) AS rating_distribution
  FROM (SELECT CAST(rating AS VARCHAR) AS k, count(*) AS n FROM f GROUP BY rating)
)
SELECT input_rows, valid_rows_before_deduplication, output_rows, invalid_rating_rows, empty_text_rows,
  missing_parent_asin_rows, missing_user_id_rows, invalid_timestamp_rows,
  valid_rows_before_deduplication - output_rows AS duplicate_rows_removed,
  CASE WHEN vk > 0 THEN ((2 * vt * 10000 + vk) // (2 * vk)) / 10000.0 END AS verified_purchase_rate,
  median_text_length, rating_distribution, min_review_ts, max_review_ts
FROM i, o, h
