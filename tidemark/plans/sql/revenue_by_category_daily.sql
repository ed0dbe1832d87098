-- Purchases and revenue in cents per day and catalog category.
SELECT CAST(a."timestamp" AS DATE) AS day, p.category, count(*) AS n_purchases,
       CAST(sum(round(CAST(a.product_price AS DOUBLE) * 100)) AS BIGINT) AS revenue_cents
FROM activity_log a LEFT JOIN products p ON p.product_id = a.product_id
WHERE a.event_type = 'purchase' GROUP BY ALL
