-- The current activity table: export at the start of binlog file 61, then
-- the later changes; per id the highest position wins, a read losing ties.
WITH feed AS (
  SELECT CASE WHEN op = 'd' THEN before_id ELSE after_id END AS id, op, seq,
         CASE op WHEN 'r' THEN 0 WHEN 'd' THEN 1 ELSE 2 END AS rk,
         after_user_id AS user_id, after_product_id AS product_id, after_product_name AS product_name,
         after_product_price AS product_price, after_event_type AS event_type, after_timestamp AS "timestamp"
  FROM change_events WHERE seq > 610000000000000
  UNION ALL
  SELECT id, 'r', 610000000000000, 0, user_id, product_id, product_name, product_price, event_type, "timestamp"
  FROM activity_log
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC, rk DESC) AS rn FROM feed
)
SELECT id, user_id, product_id, product_name, product_price, event_type, "timestamp"
FROM ranked WHERE rn = 1 AND op <> 'd'
