-- Accepted write requests numbered after the export's largest id.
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
), ok AS (
  SELECT * FROM e
  WHERE uid IS NOT NULL AND pid IS NOT NULL AND name IS NOT NULL AND length(name) <= 255
    AND price IS NOT NULL AND NOT isnan(price) AND NOT isinf(price)
    AND event_type IS NOT NULL AND length(event_type) <= 50 AND event_time IS NOT NULL
)
SELECT (SELECT max(id) FROM activity_log) + row_number() OVER (ORDER BY received_at, request_id) AS id,
       uid AS user_id, pid AS product_id, name AS product_name, price AS product_price, event_type,
       date_trunc('second', event_time) AS "timestamp"
FROM ok
