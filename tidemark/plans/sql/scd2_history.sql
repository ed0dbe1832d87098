-- Every inserted or updated image with the log range in which it was current.
WITH d AS (SELECT DISTINCT * FROM change_events),
k AS (
  SELECT *, CASE WHEN op = 'd' THEN before_id ELSE after_id END AS key_id,
         lead(seq) OVER (PARTITION BY CASE WHEN op = 'd' THEN before_id ELSE after_id END
                         ORDER BY seq, CASE op WHEN 'r' THEN 0 WHEN 'd' THEN 1 ELSE 2 END) AS valid_to_seq
  FROM d
)
SELECT after_id AS id, after_user_id AS user_id, after_product_id AS product_id,
       after_product_name AS product_name, after_product_price AS product_price,
       after_event_type AS event_type, after_timestamp AS "timestamp",
       seq AS valid_from_seq, valid_to_seq, valid_to_seq IS NULL AS is_current
FROM k WHERE op IN ('c', 'u')
