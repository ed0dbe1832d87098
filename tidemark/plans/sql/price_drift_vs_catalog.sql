-- Rows per catalog product whose recorded price or name differs from the catalog.
WITH j AS (
  SELECT a.product_id,
    (p.product_price IS NULL OR isnan(p.product_price) OR a.product_price <> CAST(p.product_price AS FLOAT)) AS pd,
    (p.product_name IS NULL OR a.product_name <> p.product_name) AS nd
  FROM activity_log a JOIN products p ON p.product_id = a.product_id
)
SELECT product_id, count(*) AS n_rows, count(*) FILTER (WHERE pd) AS n_price_diff, count(*) FILTER (WHERE nd) AS n_name_diff
FROM j GROUP BY product_id HAVING count(*) FILTER (WHERE pd) > 0 OR count(*) FILTER (WHERE nd) > 0
