-- Gold monthly rating table over Electronics reviews; ratios to 4 decimals, half up.
WITH f AS (SELECT * FROM {{fact_review_build}} WHERE category = 'Electronics'),
g AS (
  SELECT review_month, review_year, count(*) AS n, sum(rating)::HUGEINT AS rs,
         count(*) FILTER (WHERE rating <= 2) AS low,
         count(*) FILTER (WHERE rating = 1) AS s1, count(*) FILTER (WHERE rating = 2) AS s2,
         count(*) FILTER (WHERE rating = 3) AS s3, count(*) FILTER (WHERE rating = 4) AS s4,
         count(*) FILTER (WHERE rating = 5) AS s5,
         count(*) FILTER (WHERE coalesce(verified_purchase, FALSE)) AS ver,
         sum(helpful_vote)::HUGEINT AS hv
  FROM f GROUP BY review_month, review_year
)
SELECT review_month, review_year, n AS review_count,
  ((2 * rs * 10000 + n) // (2 * n)) / 10000.0 AS average_rating,
  low AS low_rating_count,
  ((2 * low * 1000000 + n) // (2 * n)) / 10000.0 AS low_rating_pct,
  s1 AS one_star_count, s2 AS two_star_count, s3 AS three_star_count, s4 AS four_star_count, s5 AS five_star_count,
  ver AS verified_purchase_count,
  ((2 * ver * 1000000 + n) // (2 * n)) / 10000.0 AS verified_purchase_pct,
  CAST(hv AS BIGINT) AS helpful_vote_count
FROM g
