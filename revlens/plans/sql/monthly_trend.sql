-- Per month over Electronics reviews; ratios rounded half up to 2 decimals.
WITH f AS (SELECT * FROM {{fact_review_build}} WHERE category = 'Electronics'),
g AS (
  SELECT review_month, count(*) AS n, sum(rating)::HUGEINT AS rs,
         count(*) FILTER (WHERE rating <= 2) AS low,
         count(*) FILTER (WHERE coalesce(verified_purchase, FALSE)) AS ver
  FROM f GROUP BY review_month
)
SELECT review_month, n AS review_count,
  ((2 * rs * 100 + n) // (2 * n)) / 100.0 AS average_rating,
  low AS low_rating_count,
  ((2 * low * 10000 + n) // (2 * n)) / 100.0 AS low_rating_pct,
  ((2 * ver * 10000 + n) // (2 * n)) / 100.0 AS verified_purchase_pct
FROM g
