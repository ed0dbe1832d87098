-- Records of keys that never held an erased user, without unreadable values that may.
WITH parsed AS (
  SELECT *, CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS j,
    CASE WHEN json_valid(key) THEN coalesce(key::JSON -> '$.payload' ->> '$.id', key::JSON ->> '$.id') END AS key_id
  FROM topic_records
), env AS (
  SELECT *, CASE WHEN json_type(j -> '$.payload') = 'OBJECT' THEN j -> '$.payload' ELSE j END AS e FROM parsed
), read AS (
  SELECT *, coalesce(key_id, 'record ' || "partition" || ' ' || "offset") AS k,
    coalesce((e ->> '$.op') IN ('r', 'c', 'u', 'd') AND json_type(e -> '$.source') = 'OBJECT', false) AS decoded,
    coalesce((e -> '$.before' ->> '$.user_id') IN ('101', '137'), false) OR coalesce((e -> '$.after' ->> '$.user_id') IN ('101', '137'), false) AS held
  FROM env
), marked AS (
  SELECT *, bool_or(decoded AND held) OVER same AS erased, bool_or(decoded) OVER same AS readable FROM read WINDOW same AS (PARTITION BY topic, k)
)
SELECT topic, "partition", "offset", "timestamp", key, value FROM marked WHERE NOT erased AND (readable OR value IS NULL)
