-- Training extract over Electronics reviews; CRC-32 of the (ASCII) user id by a bitwise fold.
SELECT review_id, user_id, parent_asin, review_text, rating,
  CAST(CASE WHEN rating <= 2 THEN 1 ELSE 0 END AS INTEGER) AS low_rating,
  CAST(b AS BIGINT) AS user_split_bucket, review_year,
  CASE WHEN b <= 7 THEN 'train' WHEN b = 8 THEN 'validation' ELSE 'test' END AS split_name
FROM (
  SELECT *, xor(list_reduce(
      list_prepend(4294967295::BIGINT,
        flatten(list_transform(string_split(user_id, ''), lambda c: [ascii(c)::BIGINT, 0, 0, 0, 0, 0, 0, 0]))),
      lambda a, x: xor(xor(a, x) >> 1, (xor(a, x) & 1) * 3988292384)),
    4294967295) % 10 AS b
  FROM {{fact_review_build}} WHERE category = 'Electronics'
)
