-- Share of Electronics reviews (sample and arrivals) whose product is in the dimension.
WITH raw AS (
  SELECT 0 AS source_rank, line_no AS source_row, category, rating, title, text, asin, parent_asin, user_id, timestamp, helpful_vote, verified_purchase FROM raw_reviews
  UNION ALL
  SELECT 1, seq, category, rating, title, text, asin, parent_asin, user_id, timestamp, helpful_vote, verified_purchase FROM review_updates
), f AS (SELECT * FROM ({{fact_review_build_any}}) WHERE category = 'Electronics'),
j AS (SELECT f.parent_asin IN (SELECT parent_asin FROM {{dim_product_build}}) AS hit FROM f)
SELECT count(*) AS review_rows, count(*) FILTER (WHERE hit) AS matched_review_rows,
  count(*) FILTER (WHERE NOT hit) AS unmatched_review_rows,
  CASE WHEN count(*) > 0 THEN ((2 * count(*) FILTER (WHERE hit) * 10000 + count(*)) // (2 * count(*))) / 100.0 END AS metadata_join_coverage_pct
FROM j
