-- Activity replicas of all shop databases in one table.
WITH parsed AS (
  SELECT topic, "partition", "offset", "timestamp" AS broker_time, key, value,
         CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS j
  FROM topic_records WHERE value IS NOT NULL
), env AS (
  SELECT *, CASE WHEN json_type(j -> '$.payload') = 'OBJECT' THEN j -> '$.payload' ELSE j END AS e FROM parsed
), decoded AS (
  SELECT topic, "partition", "offset", key, e ->> '$.op' AS op,
    e -> '$.source' ->> '$.db' AS db, e -> '$.source' ->> '$.table' AS "table",
    CAST(regexp_extract(e -> '$.source' ->> '$.file', '[^.]*$') AS BIGINT) * 10000000000000
      + CAST(e -> '$.source' ->> '$.pos' AS BIGINT) * 10 + CAST(e -> '$.source' ->> '$.row' AS BIGINT) AS seq,
    CAST(e ->> '$.ts_ms' AS BIGINT) AS ts_ms,
    CAST(e -> '$.before' ->> '$.id' AS BIGINT) AS before_id,
    CAST(e -> '$.before' ->> '$.user_id' AS BIGINT) AS before_user_id,
    CAST(e -> '$.before' ->> '$.product_id' AS BIGINT) AS before_product_id,
    e -> '$.before' ->> '$.product_name' AS before_product_name,
    CAST(e -> '$.before' ->> '$.product_price' AS FLOAT) AS before_product_price,
    e -> '$.before' ->> '$.event_type' AS before_event_type,
    make_timestamp(CAST(e -> '$.before' ->> '$.timestamp' AS BIGINT) * 1000) AS before_timestamp,
    e -> '$.before' ->> '$.session_id' AS before_session_id,
    CAST(e -> '$.after' ->> '$.id' AS BIGINT) AS after_id,
    CAST(e -> '$.after' ->> '$.user_id' AS BIGINT) AS after_user_id,
    CAST(e -> '$.after' ->> '$.product_id' AS BIGINT) AS after_product_id,
    e -> '$.after' ->> '$.product_name' AS after_product_name,
    CAST(e -> '$.after' ->> '$.product_price' AS FLOAT) AS after_product_price,
    e -> '$.after' ->> '$.event_type' AS after_event_type,
    make_timestamp(CAST(e -> '$.after' ->> '$.timestamp' AS BIGINT) * 1000) AS after_timestamp,
    e -> '$.after' ->> '$.session_id' AS after_session_id
  FROM env WHERE e ->> '$.op' IN ('r', 'c', 'u', 'd') AND json_type(e -> '$.source') = 'OBJECT'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY db, CASE WHEN op = 'd' THEN before_id ELSE after_id END ORDER BY seq DESC, CASE op WHEN 'r' THEN 0 WHEN 'd' THEN 1 ELSE 2 END DESC) AS rn
  FROM decoded WHERE "table" = 'user_activity_log'
)
SELECT db, after_id AS id, after_user_id AS user_id, after_product_id AS product_id, after_product_name AS product_name, after_product_price AS product_price, after_event_type AS event_type, after_timestamp AS "timestamp", after_session_id AS session_id
FROM ranked WHERE rn = 1 AND op <> 'd'
