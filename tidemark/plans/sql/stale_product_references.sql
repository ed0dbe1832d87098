-- Products the activity refers to that the catalog lacks.
SELECT product_id, count(*) AS n_rows, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM activity_log WHERE product_id NOT IN (SELECT product_id FROM products) GROUP BY product_id
