-- Distinct changes and tombstones numbered per key in delivery order.
WITH d AS (
  SELECT DISTINCT CASE WHEN op = 'd' THEN before_id ELSE after_id END AS key_id, seq, op FROM change_events
), r AS (
  SELECT key_id, seq, op, false AS tombstone FROM d
  UNION ALL SELECT key_id, seq, op, true FROM d WHERE op = 'd'
)
SELECT key_id, row_number() OVER (PARTITION BY key_id ORDER BY seq, CASE WHEN op = 'd' THEN 0 ELSE 1 END, tombstone) AS position,
       seq, op, tombstone
FROM r
