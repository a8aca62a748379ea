-- Reviews of the sample and the arrivals whose product is not in the dimension.
WITH raw AS (
  SELECT 0 AS source_rank, line_no AS source_row, category, rating, title, text, asin, parent_asin, user_id, timestamp, helpful_vote, verified_purchase FROM raw_reviews
  UNION ALL
  SELECT 1, seq, category, rating, title, text, asin, parent_asin, user_id, timestamp, helpful_vote, verified_purchase FROM review_updates
)
SELECT review_id, parent_asin FROM ({{fact_review_build_any}}) f
WHERE parent_asin NOT IN (SELECT parent_asin FROM {{dim_product_build}})
