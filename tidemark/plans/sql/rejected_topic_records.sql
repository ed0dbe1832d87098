-- Records whose value is not a valid envelope, with the first reason.
WITH p AS (
  SELECT topic, "partition", "offset", value,
         CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS j
  FROM topic_records WHERE value IS NOT NULL
), e AS (
  SELECT *, CASE WHEN json_type(j -> '$.payload') = 'OBJECT' THEN j -> '$.payload' ELSE j END AS env FROM p
), r AS (
  SELECT topic, "partition", "offset", value,
    CASE WHEN j IS NULL THEN 'malformed'
         WHEN env ->> '$.op' IS NULL THEN 'no_op'
         WHEN env ->> '$.op' NOT IN ('r', 'c', 'u', 'd') THEN 'bad_op'
         WHEN json_type(env -> '$.source') IS DISTINCT FROM 'OBJECT' THEN 'no_source' END AS reason
  FROM e
)
SELECT * FROM r WHERE reason IS NOT NULL
