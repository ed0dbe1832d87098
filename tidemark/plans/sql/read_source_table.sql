-- The export as stored.
SELECT id, user_id, product_id, product_name, product_price, event_type, "timestamp" FROM activity_log
