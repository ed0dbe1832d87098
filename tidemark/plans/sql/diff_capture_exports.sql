-- Net inserts, updates and deletes between the two exports.
SELECT coalesce(n.id, o.id) AS id,
  CASE WHEN n.id IS NULL THEN 'd' WHEN o.id IS NULL THEN 'c' ELSE 'u' END AS op,
  610000000000000 AS seq,
  o.id AS before_id, o.user_id AS before_user_id, o.product_id AS before_product_id,
  o.product_name AS before_product_name, o.product_price AS before_product_price,
  o.event_type AS before_event_type, o."timestamp" AS before_timestamp,
  n.id AS after_id, n.user_id AS after_user_id, n.product_id AS after_product_id,
  n.product_name AS after_product_name, n.product_price AS after_product_price,
  n.event_type AS after_event_type, n."timestamp" AS after_timestamp
FROM activity_log_prev o FULL OUTER JOIN activity_log n ON o.id = n.id
WHERE o.id IS NULL OR n.id IS NULL
   OR o.user_id IS DISTINCT FROM n.user_id OR o.product_id IS DISTINCT FROM n.product_id
   OR o.product_name IS DISTINCT FROM n.product_name OR o.product_price IS DISTINCT FROM n.product_price
   OR o.event_type IS DISTINCT FROM n.event_type OR o."timestamp" IS DISTINCT FROM n."timestamp"
