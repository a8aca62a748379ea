-- Per product the three most helpful low-rated Electronics reviews.
SELECT parent_asin, CAST(rk AS INTEGER) AS rank, review_id, helpful_vote, rating FROM (
  SELECT *, row_number() OVER (PARTITION BY parent_asin ORDER BY helpful_vote DESC, review_ts DESC, review_id) AS rk
  FROM {{fact_review_build}} WHERE category = 'Electronics' AND rating <= 2
) WHERE rk <= 3
