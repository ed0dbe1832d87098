-- Cart additions without an equal or later purchase of the same product.
SELECT user_id, product_id, count(*) AS n_added, min("timestamp") AS first_added, max("timestamp") AS last_added
FROM activity_log a
WHERE event_type = 'add_to_cart' AND NOT EXISTS (
  SELECT 1 FROM activity_log p WHERE p.event_type = 'purchase' AND p.user_id = a.user_id
    AND p.product_id = a.product_id AND p."timestamp" >= a."timestamp")
GROUP BY user_id, product_id
