-- Products with at least one per cent of all activity rows (exact counts).
WITH c AS (SELECT product_id, count(*) AS est_rows FROM activity_log GROUP BY product_id)
SELECT product_id, est_rows FROM c WHERE est_rows >= 0.01 * (SELECT count(*) FROM activity_log)
