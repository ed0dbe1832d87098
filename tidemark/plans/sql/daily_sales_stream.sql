-- Purchases and revenue per day and product after replaying the feed onto the export.
WITH c AS (
  SELECT id, user_id, product_id, product_price, event_type, "timestamp", 610000000000000 AS seq, 'r' AS op FROM activity_log
  UNION ALL
  SELECT CASE WHEN op = 'd' THEN before_id ELSE after_id END, after_user_id, after_product_id, after_product_price, after_event_type,
         after_timestamp, seq, op FROM change_events WHERE seq > 610000000000000
), r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC, op = 'd') AS place FROM c)
SELECT CAST("timestamp" AS DATE) AS day, product_id, count(*) AS n_purchases,
       CAST(sum(CAST(round(CAST(product_price AS DOUBLE) * 100) AS BIGINT)) AS BIGINT) AS revenue_cents
FROM r WHERE place = 1 AND op <> 'd' AND event_type = 'purchase' GROUP BY ALL
