-- Every rule a raw request breaks, one row per failing column, first reason.
WITH t AS (
  SELECT request_id, received_at, user_id AS raw_user, product_id AS raw_product, event_type, event_time,
    trim(user_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS u,
    trim(product_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS p
  FROM incoming_activity
), c AS (
  SELECT t.*, CASE WHEN regexp_full_match(u, '[+-]?[0-9]+') THEN TRY_CAST(u AS BIGINT) END AS uid,
         CASE WHEN regexp_full_match(p, '[+-]?[0-9]+') THEN TRY_CAST(p AS BIGINT) END AS pid
  FROM t
), e AS (
  SELECT c.*, pr.product_name AS name, CAST(pr.product_price AS FLOAT) AS price
  FROM c LEFT JOIN products pr ON pr.product_id = c.pid
), v AS (
  SELECT request_id, received_at, 'user_id' AS "column",
    CASE WHEN raw_user IS NULL THEN 'null' WHEN uid IS NULL THEN 'cast' END AS reason FROM e
  UNION ALL SELECT request_id, received_at, 'product_id',
    CASE WHEN raw_product IS NULL THEN 'null' WHEN pid IS NULL THEN 'cast' END FROM e
  UNION ALL SELECT request_id, received_at, 'product_name',
    CASE WHEN name IS NULL THEN 'null' WHEN length(name) > 255 THEN 'length' END FROM e
  UNION ALL SELECT request_id, received_at, 'product_price',
    CASE WHEN price IS NULL THEN 'null' WHEN isnan(price) OR isinf(price) THEN 'not_finite' END FROM e
  UNION ALL SELECT request_id, received_at, 'event_type',
    CASE WHEN event_type IS NULL THEN 'null' WHEN length(event_type) > 50 THEN 'length' END FROM e
  UNION ALL SELECT request_id, received_at, 'timestamp', CASE WHEN event_time IS NULL THEN 'null' END FROM e
)
SELECT * FROM v WHERE reason IS NOT NULL
