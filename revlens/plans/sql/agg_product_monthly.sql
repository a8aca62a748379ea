-- Gold product-by-month table over Electronics reviews joined to the dimension.
WITH f AS (SELECT * FROM {{fact_review_build}} WHERE category = 'Electronics'),
d AS (SELECT * FROM {{dim_product_build}}),
g AS (
  SELECT review_month, review_year, parent_asin, count(*) AS n, sum(rating)::HUGEINT AS rs,
         count(*) FILTER (WHERE rating <= 2) AS low,
         count(*) FILTER (WHERE coalesce(verified_purchase, FALSE)) AS ver,
         sum(helpful_vote)::HUGEINT AS hv
  FROM f GROUP BY review_month, review_year, parent_asin
)
SELECT g.review_month, g.review_year, g.parent_asin, d.product_title, d.main_category, d.store, d.price, d.price_status,
  n AS review_count,
  ((2 * rs * 10000 + n) // (2 * n)) / 10000.0 AS average_rating,
  low AS low_rating_count,
  ((2 * low * 1000000 + n) // (2 * n)) / 10000.0 AS low_rating_pct,
  ver AS verified_purchase_count,
  sign(hv) * ((2 * abs(hv) * 10000 + n) // (2 * n)) / 10000.0 AS average_helpful_votes,
  CAST(hv AS BIGINT) AS helpful_vote_count
FROM g JOIN d ON g.parent_asin = d.parent_asin
