-- Distinct users per day who viewed, carted, purchased, and did all three.
WITH u AS (
  SELECT CAST("timestamp" AS DATE) AS day, user_id,
         max(CASE WHEN event_type = 'view' THEN 1 ELSE 0 END) AS v,
         max(CASE WHEN event_type = 'add_to_cart' THEN 1 ELSE 0 END) AS c,
         max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS p
  FROM activity_log GROUP BY ALL
)
SELECT day, CAST(sum(v) AS BIGINT) AS n_view, CAST(sum(c) AS BIGINT) AS n_cart, CAST(sum(p) AS BIGINT) AS n_purchase,
       count(*) FILTER (WHERE v + c + p = 3) AS n_all
FROM u GROUP BY day
