-- The twenty most active users with their purchases.
WITH u AS (
  SELECT user_id, count(*) AS n_events, count(*) FILTER (WHERE event_type = 'purchase') AS n_purchases
  FROM activity_log GROUP BY user_id
), r AS (SELECT *, CAST(row_number() OVER (ORDER BY n_events DESC, user_id) AS INTEGER) AS rank FROM u)
SELECT rank, user_id, n_events, n_purchases FROM r WHERE rank <= 20
