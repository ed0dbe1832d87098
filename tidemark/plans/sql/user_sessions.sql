-- Sessions per user with a 30-minute inactivity gap.
WITH o AS (
  SELECT user_id, "timestamp", event_type,
         lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp") AS prev
  FROM activity_log
), s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR "timestamp" > prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
            OVER (PARTITION BY user_id ORDER BY "timestamp" RANGE UNBOUNDED PRECEDING) AS sid
  FROM o
)
SELECT user_id, min("timestamp") AS session_start, max("timestamp") AS session_end, count(*) AS n_events,
       count(*) FILTER (WHERE event_type = 'purchase') AS n_purchases
FROM s GROUP BY user_id, sid
