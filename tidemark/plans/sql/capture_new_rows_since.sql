-- Inserts for export rows above the previous export's largest id.
SELECT id, 'c' AS op, 610000000000000 AS seq, id AS after_id, user_id AS after_user_id,
  product_id AS after_product_id, product_name AS after_product_name, product_price AS after_product_price,
  event_type AS after_event_type, "timestamp" AS after_timestamp
FROM activity_log WHERE id > (SELECT max(id) FROM activity_log_prev)
