-- One-row integrity check of the Electronics review fact.
SELECT count(*) AS review_rows, count(DISTINCT review_id) AS distinct_review_ids,
  count(*) FILTER (WHERE review_id IS NULL OR review_id = '') AS missing_review_id,
  count(*) FILTER (WHERE parent_asin IS NULL OR parent_asin = '') AS missing_parent_asin,
  count(*) FILTER (WHERE user_id IS NULL OR user_id = '') AS missing_user_id,
  count(*) FILTER (WHERE review_text IS NULL OR length(review_text) = 0) AS empty_review_text,
  count(*) FILTER (WHERE rating NOT BETWEEN 1 AND 5) AS invalid_rating,
  count(*) FILTER (WHERE review_ts IS NULL) AS missing_review_ts,
  min(review_ts) AS earliest_review, max(review_ts) AS latest_review
FROM {{fact_review_build}} WHERE category = 'Electronics'
