-- Per Electronics product-month: reviews, mean over it and the two calendar months before, burst flag.
WITH m AS (
  SELECT parent_asin, review_month, count(*) AS review_count,
    CAST(substr(review_month, 1, 4) AS INTEGER) * 12 + CAST(substr(review_month, 6, 2) AS INTEGER) AS mi
  FROM {{fact_review_build}} WHERE category = 'Electronics' GROUP BY parent_asin, review_month
), w AS (
  SELECT *, sum(review_count) OVER (PARTITION BY parent_asin ORDER BY mi RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS three
  FROM m
)
SELECT parent_asin, review_month, review_count, ((2 * three * 10000 + 3) // 6) / 10000.0 AS rolling_3m_mean,
  review_count >= 5 AND review_count > three - review_count AS burst
FROM w
