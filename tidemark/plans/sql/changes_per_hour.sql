-- Distinct changes per UTC hour of capture time and op.
WITH ident AS (
  SELECT DISTINCT CASE WHEN op = 'd' THEN before_id ELSE after_id END AS k, seq, op, ts_ms FROM change_events
)
SELECT make_timestamp((ts_ms // 3600000) * 3600000 * 1000) AS hour, op, count(*) AS n_changes
FROM (SELECT DISTINCT ON (k, seq, op) * FROM ident) GROUP BY ALL
