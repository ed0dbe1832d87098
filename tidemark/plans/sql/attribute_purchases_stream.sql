WITH activity AS (
  SELECT DISTINCT after_id AS id, after_user_id AS user_id, after_product_id AS product_id, after_timestamp AS ts, after_event_type AS kind
  FROM change_events
  WHERE op = 'c' AND seq NOT IN (SELECT seq FROM change_events WHERE op = 'd' AND seq IS NOT NULL)
), led AS (
  SELECT p.id, max(struct_pack(ts := v.ts, id := v.id)) AS view
  FROM activity p JOIN activity v ON v.user_id = p.user_id AND v.product_id = p.product_id
   AND v.ts BETWEEN p.ts - INTERVAL 7 DAY AND p.ts
  WHERE p.kind = 'purchase' AND v.kind = 'view'
  GROUP BY p.id
)
SELECT p.id AS purchase_id, p.user_id, p.product_id, p.ts AS purchased_at, led.view.id AS view_id, led.view.ts AS viewed_at
FROM activity p LEFT JOIN led ON led.id = p.id
WHERE p.kind = 'purchase'
