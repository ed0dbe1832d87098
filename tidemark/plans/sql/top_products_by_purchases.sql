-- The ten most purchased products per day, ties by lower product id.
WITH c AS (
  SELECT CAST("timestamp" AS DATE) AS day, product_id, count(*) AS n_purchases
  FROM activity_log WHERE event_type = 'purchase' GROUP BY ALL
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY n_purchases DESC, product_id) AS INTEGER) AS rank FROM c
)
SELECT day, rank, product_id, n_purchases FROM r WHERE rank <= 10
