-- The export as reads at the start of binlog file 61, then every later change.
SELECT id, 'r' AS op, 610000000000000 AS seq,
  CAST(NULL AS BIGINT) AS before_id, CAST(NULL AS BIGINT) AS before_user_id, CAST(NULL AS BIGINT) AS before_product_id,
  CAST(NULL AS VARCHAR) AS before_product_name, CAST(NULL AS FLOAT) AS before_product_price,
  CAST(NULL AS VARCHAR) AS before_event_type, CAST(NULL AS TIMESTAMP) AS before_timestamp,
  id AS after_id, user_id AS after_user_id, product_id AS after_product_id, product_name AS after_product_name,
  product_price AS after_product_price, event_type AS after_event_type, "timestamp" AS after_timestamp
FROM activity_log
UNION ALL
SELECT CASE WHEN op = 'd' THEN before_id ELSE after_id END, op, seq,
  before_id, before_user_id, before_product_id, before_product_name, before_product_price, before_event_type,
  before_timestamp, after_id, after_user_id, after_product_id, after_product_name, after_product_price,
  after_event_type, after_timestamp
FROM change_events WHERE seq > 610000000000000
