-- Rows per event type in one-hour windows starting every quarter hour.
WITH s AS (
  SELECT event_type, time_bucket(INTERVAL 15 MINUTE, "timestamp") - k * INTERVAL 15 MINUTE AS window_start
  FROM activity_log, range(0, 4) t(k)
)
SELECT window_start, event_type, count(*) AS n_events FROM s GROUP BY ALL
