-- Rows and distinct users per wall-clock hour and event type.
SELECT date_trunc('hour', "timestamp") AS hour, event_type, count(*) AS n_events, count(DISTINCT user_id) AS n_users
FROM activity_log GROUP BY ALL
