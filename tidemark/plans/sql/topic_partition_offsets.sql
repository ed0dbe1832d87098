-- Per topic and partition: offsets, records, tombstones, rejected values, highest decoded position.
WITH p AS (
  SELECT topic, "partition", "offset", value,
         CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS j
  FROM topic_records
), e AS (
  SELECT *, CASE WHEN json_type(j -> '$.payload') = 'OBJECT' THEN j -> '$.payload' ELSE j END AS env FROM p
), s AS (
  SELECT topic, "partition", "offset",
    CASE WHEN value IS NULL THEN 'tombstone'
         WHEN j IS NULL OR env ->> '$.op' IS NULL OR env ->> '$.op' NOT IN ('r', 'c', 'u', 'd')
           OR json_type(env -> '$.source') IS DISTINCT FROM 'OBJECT' THEN 'rejected' ELSE 'ok' END AS status,
    CAST(regexp_extract(env -> '$.source' ->> '$.file', '[^.]*$') AS BIGINT) * 10000000000000
      + CAST(env -> '$.source' ->> '$.pos' AS BIGINT) * 10 + CAST(env -> '$.source' ->> '$.row' AS BIGINT) AS seq
  FROM e
)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS n_records,
       count(*) FILTER (WHERE status = 'tombstone') AS n_tombstones,
       count(*) FILTER (WHERE status = 'rejected') AS n_rejected,
       max(seq) FILTER (WHERE status = 'ok') AS max_seq
FROM s GROUP BY topic, "partition"
