-- Users with more than twenty rows in some one-minute window starting at a row.
WITH w AS (
  SELECT user_id, "timestamp",
         count(*) OVER (PARTITION BY user_id ORDER BY "timestamp"
                        RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECOND FOLLOWING) AS n
  FROM activity_log
)
SELECT user_id, max(n) AS max_per_minute, min("timestamp") FILTER (WHERE n > 20) AS first_burst_start
FROM w GROUP BY user_id HAVING max(n) > 20
