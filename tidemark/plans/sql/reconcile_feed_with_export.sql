-- Disagreements between the feed's state at the export position and the export.
WITH ranked AS (
  SELECT *, CASE WHEN op = 'd' THEN before_id ELSE after_id END AS k,
         row_number() OVER (PARTITION BY CASE WHEN op = 'd' THEN before_id ELSE after_id END
                            ORDER BY seq DESC, CASE op WHEN 'r' THEN 0 WHEN 'd' THEN 1 ELSE 2 END DESC) AS rn
  FROM change_events WHERE seq <= 610000000000000
), w AS (SELECT * FROM ranked WHERE rn = 1)
SELECT w.k AS id,
  CASE WHEN w.op <> 'd' AND a.id IS NULL THEN 'missing'
       WHEN w.op = 'd' AND a.id IS NOT NULL THEN 'unexpected'
       WHEN w.op <> 'd' AND (a.user_id IS DISTINCT FROM w.after_user_id OR a.product_id IS DISTINCT FROM w.after_product_id
         OR a.product_name IS DISTINCT FROM w.after_product_name OR a.product_price IS DISTINCT FROM w.after_product_price
         OR a.event_type IS DISTINCT FROM w.after_event_type OR a."timestamp" IS DISTINCT FROM w.after_timestamp
         OR a.id IS DISTINCT FROM w.after_id) THEN 'differs' END AS issue
FROM w LEFT JOIN activity_log a ON a.id = w.k
WHERE issue IS NOT NULL
