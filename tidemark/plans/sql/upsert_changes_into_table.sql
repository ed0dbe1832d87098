-- The export after merging the changes of binlog file 61.
WITH b AS (
  SELECT *, CASE WHEN op = 'd' THEN before_id ELSE after_id END AS k,
         row_number() OVER (PARTITION BY CASE WHEN op = 'd' THEN before_id ELSE after_id END
                            ORDER BY seq DESC, CASE op WHEN 'r' THEN 0 WHEN 'd' THEN 1 ELSE 2 END DESC) AS rn
  FROM change_events WHERE seq >= 610000000000000 AND seq < 620000000000000
), w AS (SELECT * FROM b WHERE rn = 1)
SELECT id, user_id, product_id, product_name, product_price, event_type, "timestamp"
FROM activity_log WHERE id NOT IN (SELECT k FROM w)
UNION ALL
SELECT after_id, after_user_id, after_product_id, after_product_name, after_product_price, after_event_type,
       after_timestamp
FROM w WHERE op <> 'd'
