-- Products with at least five Electronics reviews, with attributes; 2-decimal ratios.
WITH f AS (SELECT * FROM {{fact_review_build}} WHERE category = 'Electronics'),
d AS (SELECT * FROM {{dim_product_build}}),
g AS (
  SELECT parent_asin, count(*) AS n, sum(rating)::HUGEINT AS rs,
         count(*) FILTER (WHERE rating <= 2) AS low, sum(helpful_vote)::HUGEINT AS hv
  FROM f GROUP BY parent_asin HAVING count(*) >= 5
)
SELECT g.parent_asin, d.product_title, d.main_category, d.price, n AS review_count,
  ((2 * rs * 100 + n) // (2 * n)) / 100.0 AS sampled_average_rating,
  ((2 * low * 10000 + n) // (2 * n)) / 100.0 AS low_rating_pct,
  sign(hv) * ((2 * abs(hv) * 100 + n) // (2 * n)) / 100.0 AS average_helpful_votes
FROM g JOIN d ON g.parent_asin = d.parent_asin
