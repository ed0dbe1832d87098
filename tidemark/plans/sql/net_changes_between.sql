-- One net change per id for the distinct changes in binlog files 61 to 70.
WITH d AS (
  SELECT DISTINCT * FROM change_events WHERE seq >= 610000000000000 AND seq < 710000000000000
), k AS (
  SELECT *, CASE WHEN op = 'd' THEN before_id ELSE after_id END AS id,
         CASE op WHEN 'r' THEN 0 WHEN 'd' THEN 1 ELSE 2 END AS rk FROM d
), f AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq, rk) AS rf,
            row_number() OVER (PARTITION BY id ORDER BY seq DESC, rk DESC) AS rl FROM k
), pair AS (
  SELECT a.id, a.op AS first_op, b.op AS last_op,
         a.before_id, a.before_user_id, a.before_product_id, a.before_product_name, a.before_product_price,
         a.before_event_type, a.before_timestamp,
         b.after_id, b.after_user_id, b.after_product_id, b.after_product_name, b.after_product_price,
         b.after_event_type, b.after_timestamp
  FROM f a JOIN f b ON a.id = b.id AND a.rf = 1 AND b.rl = 1
), n AS (
  SELECT *, CASE WHEN first_op = 'c' AND last_op <> 'd' THEN 'c'
                 WHEN first_op = 'c' AND last_op = 'd' THEN NULL
                 WHEN last_op = 'd' THEN 'd' ELSE 'u' END AS op
  FROM pair
)
SELECT id, op,
  CASE WHEN first_op = 'c' THEN NULL ELSE before_id END AS before_id,
  CASE WHEN first_op = 'c' THEN NULL ELSE before_user_id END AS before_user_id,
  CASE WHEN first_op = 'c' THEN NULL ELSE before_product_id END AS before_product_id,
  CASE WHEN first_op = 'c' THEN NULL ELSE before_product_name END AS before_product_name,
  CASE WHEN first_op = 'c' THEN NULL ELSE before_product_price END AS before_product_price,
  CASE WHEN first_op = 'c' THEN NULL ELSE before_event_type END AS before_event_type,
  CASE WHEN first_op = 'c' THEN NULL ELSE before_timestamp END AS before_timestamp,
  CASE WHEN last_op = 'd' THEN NULL ELSE after_id END AS after_id,
  CASE WHEN last_op = 'd' THEN NULL ELSE after_user_id END AS after_user_id,
  CASE WHEN last_op = 'd' THEN NULL ELSE after_product_id END AS after_product_id,
  CASE WHEN last_op = 'd' THEN NULL ELSE after_product_name END AS after_product_name,
  CASE WHEN last_op = 'd' THEN NULL ELSE after_product_price END AS after_product_price,
  CASE WHEN last_op = 'd' THEN NULL ELSE after_event_type END AS after_event_type,
  CASE WHEN last_op = 'd' THEN NULL ELSE after_timestamp END AS after_timestamp
FROM n WHERE op IS NOT NULL
