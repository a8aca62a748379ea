-- Change of each product's monthly low-rating share against its previous month present.
SELECT parent_asin, review_month, review_count, low_rating_pct,
  lag(review_month) OVER w AS previous_month,
  lag(low_rating_pct) OVER w AS previous_low_rating_pct,
  round(low_rating_pct - lag(low_rating_pct) OVER w, 4) AS low_rating_pct_change
FROM {{agg_product_monthly}}
WINDOW w AS (PARTITION BY parent_asin ORDER BY review_month)
