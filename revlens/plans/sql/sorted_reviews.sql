-- Position of every cleaned review by review time, then id.
SELECT review_id, review_ts, row_number() OVER (ORDER BY review_ts, review_id) AS position
FROM {{fact_review_build}}
