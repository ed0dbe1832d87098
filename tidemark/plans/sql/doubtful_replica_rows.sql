-- Keys with records set aside after their last decoded one.
WITH parsed AS (
  SELECT topic, "partition", "offset", TRY_CAST(coalesce(key::JSON -> '$.payload' ->> '$.id', key::JSON ->> '$.id') AS BIGINT) AS key_id,
         CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS j
  FROM topic_records WHERE value IS NOT NULL
), env AS (
  SELECT *, CASE WHEN json_type(j -> '$.payload') = 'OBJECT' THEN j -> '$.payload' ELSE j END AS e FROM parsed
), seen AS (
  SELECT topic, "partition", "offset", key_id,
    coalesce(e ->> '$.op' IN ('r', 'c', 'u', 'd') AND json_type(e -> '$.source') = 'OBJECT', false) AS ok
  FROM env WHERE key_id IS NOT NULL
), last_ok AS (SELECT topic, "partition", key_id, max("offset") AS o FROM seen WHERE ok GROUP BY ALL)
SELECT topic, "partition", key_id, count(*) AS n_set_aside, min("offset") AS first_offset, max("offset") AS last_offset
FROM seen LEFT JOIN last_ok USING (topic, "partition", key_id)
WHERE NOT ok AND "offset" > coalesce(o, -1) GROUP BY ALL
