-- Per event type of the current activity table (export at the start of
-- binlog file 61 plus the later feed): rows, distinct users, cents.
WITH feed AS (
  SELECT CASE WHEN op = 'd' THEN before_id ELSE after_id END AS id, op, seq,
         CASE op WHEN 'r' THEN 0 WHEN 'd' THEN 1 ELSE 2 END AS rk,
         after_user_id AS user_id, after_product_price AS product_price, after_event_type AS event_type
  FROM change_events WHERE seq > 610000000000000
  UNION ALL
  SELECT id, 'r', 610000000000000, 0, user_id, product_price, event_type FROM activity_log
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC, rk DESC) AS rn FROM feed
)
SELECT event_type, count(*) AS n_events, count(DISTINCT user_id) AS n_users,
       CAST(sum(round(CAST(product_price AS DOUBLE) * 100)) AS BIGINT) AS price_cents
FROM ranked WHERE rn = 1 AND op <> 'd' GROUP BY event_type
