-- Per review month of valid arrivals: counts, late arrivals (over 7 days) and the largest lateness in days.
WITH raw_reviews AS (SELECT seq AS line_no, * EXCLUDE (seq) FROM review_updates),
r AS (SELECT * FROM {{review_rules}} WHERE is_valid),
a AS (SELECT r.review_month, epoch_us(u.arrived_at) - epoch_us(r.review_ts) AS late
      FROM r JOIN review_updates u ON u.seq = r.line_no)
SELECT review_month, count(*) AS valid_arrivals, count(*) FILTER (WHERE late > 7 * 86400000000) AS late_arrivals,
  CAST(floor(max(late) / 86400000000.0) AS BIGINT) AS max_lateness_days
FROM a GROUP BY review_month
