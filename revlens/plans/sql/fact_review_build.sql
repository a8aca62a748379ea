-- Review fact over raw_reviews (DuckDB): cleaned, validated, identified and
-- deduplicated, the lowest line_no surviving per review_id.
WITH cleaned AS (
  SELECT
    line_no, category,
    trim(regexp_replace(coalesce(title, ''), '[ \t\n\r\f\x0B]+', ' ', 'g'), ' ') AS title_clean,
    trim(regexp_replace(coalesce(text, ''), '[ \t\n\r\f\x0B]+', ' ', 'g'), ' ') AS text_clean,
    trim(asin, ' ') AS asin,
    trim(parent_asin, ' ') AS parent_asin,
    trim(user_id, ' ') AS user_id,
    CASE WHEN regexp_full_match(trim(rating, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN try_cast(trim(rating, ' ') AS DOUBLE) END AS rating_value,
    CASE WHEN regexp_full_match(trim(timestamp, ' '), '[+-]?[0-9]+')
         THEN try_cast(trim(timestamp, ' ') AS BIGINT) END AS ms_value,
    CASE WHEN regexp_full_match(trim(helpful_vote, ' '), '[+-]?[0-9]+')
         THEN coalesce(try_cast(trim(helpful_vote, ' ') AS BIGINT), 0) ELSE 0 END AS helpful_vote,
    CASE WHEN lower(trim(verified_purchase, ' ')) IN ('true', 't', 'yes', 'y', '1') THEN TRUE
         WHEN lower(trim(verified_purchase, ' ')) IN ('false', 'f', 'no', 'n', '0') THEN FALSE END AS verified_purchase
  FROM raw_reviews
), typed AS (
  SELECT *,
    trim(title_clean || '. ' || text_clean, '. ') AS review_text,
    CASE WHEN rating_value IN (1, 2, 3, 4, 5) THEN CAST(rating_value AS TINYINT) END AS rating,
    CASE WHEN ms_value BETWEEN -62135596800000 AND 253402300799999 THEN ms_value END AS epoch_ms
  FROM cleaned
), valid AS (
  SELECT *,
    epoch_ms(CAST(floor(epoch_ms / 1000.0) AS BIGINT) * 1000) AS review_ts,
    substr(sha256(user_id || '|' || parent_asin || '|' || CAST(epoch_ms AS VARCHAR) || '|' || review_text), 1, 24) AS review_id
  FROM typed
  WHERE rating IS NOT NULL AND epoch_ms IS NOT NULL AND length(review_text) > 0
    AND length(parent_asin) > 0 AND length(user_id) > 0
)
SELECT review_id, rating, title_clean, text_clean, review_text, asin, parent_asin, user_id, review_ts,
  lpad(CAST(year(review_ts) AS VARCHAR), 4, '0') || '-' || lpad(CAST(month(review_ts) AS VARCHAR), 2, '0') AS review_month,
  helpful_vote, verified_purchase, CAST(length(review_text) AS INTEGER) AS text_length, category,
  CAST(year(review_ts) AS SMALLINT) AS review_year
FROM valid
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY line_no) = 1
