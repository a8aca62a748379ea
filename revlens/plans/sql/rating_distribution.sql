-- Per rating over Electronics reviews: count, share of all, mean text length,
-- verified share; ratios rounded half up from exact integer ratios.
WITH f AS (SELECT * FROM {{fact_review_build}} WHERE category = 'Electronics'),
g AS (
  SELECT rating, count(*) AS n, sum(text_length)::HUGEINT AS len_sum,
         count(*) FILTER (WHERE coalesce(verified_purchase, FALSE)) AS ver
  FROM f GROUP BY rating
), t AS (SELECT *, sum(n) OVER () AS total FROM g)
SELECT rating, n AS review_count,
  ((2 * n * 10000 + total) // (2 * total)) / 100.0 AS pct_reviews,
  ((2 * len_sum * 10 + n) // (2 * n)) / 10.0 AS avg_text_length,
  ((2 * ver * 10000 + n) // (2 * n)) / 100.0 AS pct_verified
FROM t
