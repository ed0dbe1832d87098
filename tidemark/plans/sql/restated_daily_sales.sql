-- Purchases and revenue that later commits moved into or out of a day.
WITH changes AS (SELECT DISTINCT * FROM change_events), images AS (
  SELECT seq, -1 AS sign, before_timestamp AS bought_at, before_product_price AS price FROM changes WHERE before_event_type = 'purchase'
  UNION ALL
  SELECT seq, 1, after_timestamp, after_product_price FROM changes WHERE after_event_type = 'purchase'
), dated AS (
  SELECT CAST(bought_at AS DATE) AS day, CAST(DATE '2024-01-01' + CAST(seq // 10000000000000 - 1 AS INTEGER) AS DATE) AS restated_on, sign,
    sign * CAST(round(CAST(price AS DOUBLE) * 100) AS BIGINT) AS cents
  FROM images
)
SELECT day, restated_on, CAST(sum(sign) AS BIGINT) AS purchases_change, CAST(sum(cents) AS BIGINT) AS revenue_cents_change
FROM dated WHERE restated_on > day GROUP BY ALL HAVING sum(sign) <> 0 OR sum(cents) <> 0
