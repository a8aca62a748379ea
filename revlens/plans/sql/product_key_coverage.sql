-- Coverage of trimmed review keys by untrimmed raw product keys.
WITH k AS (SELECT parent_asin, count(*) AS n FROM {{review_keys}} WHERE parent_asin IS NOT NULL GROUP BY 1),
j AS (SELECT k.*, k.parent_asin IN (SELECT parent_asin FROM raw_products) AS hit FROM k)
SELECT count(*) AS distinct_review_keys, count(*) FILTER (WHERE hit) AS matched_keys,
  count(*) FILTER (WHERE NOT hit) AS unmatched_keys,
  CAST(coalesce(sum(n), 0) AS BIGINT) AS review_rows_with_key,
  CAST(coalesce(sum(n) FILTER (WHERE hit), 0) AS BIGINT) AS matched_review_rows,
  (SELECT count(*) FROM {{review_keys}} WHERE parent_asin IS NULL) AS missing_key_rows,
  coalesce(count(*) FILTER (WHERE hit) / nullif(count(*), 0), 0.0) AS key_coverage,
  coalesce(sum(n) FILTER (WHERE hit) / nullif(sum(n), 0), 0.0) AS review_weighted_coverage
FROM j
