-- Per Electronics reviewer: volume, low-rating and verified shares (2 decimals), products, active period.
SELECT user_id, count(*) AS review_count, count(*) FILTER (WHERE rating <= 2) AS low_rating_count,
  ((2 * count(*) FILTER (WHERE rating <= 2) * 10000 + count(*)) // (2 * count(*))) / 100.0 AS low_rating_pct,
  ((2 * count(*) FILTER (WHERE coalesce(verified_purchase, FALSE)) * 10000 + count(*)) // (2 * count(*))) / 100.0 AS verified_pct,
  count(DISTINCT parent_asin) AS distinct_products, min(review_ts) AS first_review_ts, max(review_ts) AS last_review_ts
FROM {{fact_review_build}} WHERE category = 'Electronics'
GROUP BY user_id
