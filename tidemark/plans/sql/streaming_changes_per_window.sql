-- Rows per ten-minute window of capture time and op, repeats included.
SELECT make_timestamp((ts_ms // 600000) * 600000 * 1000) AS window_start, op, count(*) AS n
FROM change_events GROUP BY ALL
