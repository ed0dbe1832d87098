-- The table rebuilt from the feed alone: latest change per id, deletes drop it.
WITH ranked AS (
  SELECT *, CASE WHEN op = 'd' THEN before_id ELSE after_id END AS k,
         row_number() OVER (PARTITION BY CASE WHEN op = 'd' THEN before_id ELSE after_id END
                            ORDER BY seq DESC, CASE op WHEN 'r' THEN 0 WHEN 'd' THEN 1 ELSE 2 END DESC) AS rn
  FROM change_events
)
SELECT after_id AS id, after_user_id AS user_id, after_product_id AS product_id,
       after_product_name AS product_name, after_product_price AS product_price,
       after_event_type AS event_type, after_timestamp AS "timestamp"
FROM ranked WHERE rn = 1 AND op <> 'd'
