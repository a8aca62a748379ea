-- Sample lines and later arrivals appended, every row kept with its origin.
SELECT 'sample' AS source, line_no AS source_row, category, rating, title, text, asin, parent_asin, user_id,
  timestamp, helpful_vote, verified_purchase FROM raw_reviews
UNION ALL
SELECT 'update', seq, category, rating, title, text, asin, parent_asin, user_id,
  timestamp, helpful_vote, verified_purchase FROM review_updates
