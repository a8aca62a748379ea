-- Per month and rating over Electronics reviews, unrounded means.
SELECT review_month, rating, count(*) AS review_count,
  count(*) FILTER (WHERE verified_purchase) AS verified_review_count,
  avg(helpful_vote) AS average_helpful_votes, avg(text_length) AS average_text_length
FROM {{fact_review_build}} WHERE category = 'Electronics'
GROUP BY review_month, rating
