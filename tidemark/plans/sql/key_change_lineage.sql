-- Chains of primary-key changes from each original id to its last id.
WITH RECURSIVE d AS (SELECT DISTINCT * FROM change_events),
edges AS (
  SELECT DISTINCT x.before_id AS src, y.after_id AS dst
  FROM d x JOIN d y ON x.seq = y.seq AND x.source_db = y.source_db AND x.source_table = y.source_table
  WHERE x.op = 'd' AND y.op = 'c'
),
origins AS (SELECT src FROM edges WHERE src NOT IN (SELECT dst FROM edges)),
walk(origin_id, cur, hops) AS (
  SELECT e.src, e.dst, 1 FROM edges e JOIN origins o ON e.src = o.src
  UNION ALL
  SELECT w.origin_id, e.dst, w.hops + 1 FROM walk w JOIN edges e ON e.src = w.cur
)
SELECT origin_id, arg_max(cur, hops) AS final_id, CAST(max(hops) AS INTEGER) AS hops
FROM walk GROUP BY origin_id
