-- Changes that make each shop's replica equal its export, but for keys changed since.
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
  SELECT *, CASE WHEN op = 'd' THEN before_id ELSE after_id END AS id,
    row_number() OVER (PARTITION BY db, "table", CASE WHEN op = 'd' THEN before_id ELSE after_id END
                       ORDER BY seq DESC, op = 'r', op = 'd') AS place
  FROM decoded
), newest AS (SELECT * FROM ranked WHERE place = 1), both_sides AS (
  SELECT coalesce(e.db, r.db) AS db, coalesce(e."table", r."table") AS "table", coalesce(e.id, r.id) AS id,
    e.id IS NOT NULL AS exported, r.id IS NOT NULL AND r.op <> 'd' AS live, coalesce(r.seq, 0) AS seq,
    e.user_id, e.product_id, e.product_name, e.product_price, e.event_type, e."timestamp", e.session_id,
    (r.after_user_id, r.after_product_id, r.after_product_name, r.after_product_price, r.after_event_type, r.after_timestamp, r.after_session_id)
      IS DISTINCT FROM (e.user_id, e.product_id, e.product_name, e.product_price, e.event_type, e."timestamp", e.session_id) AS differs
  FROM newest r FULL JOIN shop_exports e ON r.db = e.db AND r."table" = e."table" AND r.id = e.id
)
SELECT db, "table", id, CASE WHEN NOT live THEN 'c' WHEN NOT exported THEN 'd' ELSE 'u' END AS op,
  user_id, product_id, product_name, product_price, event_type, "timestamp", session_id
FROM both_sides WHERE seq < 850000000000000 AND (live <> exported OR (live AND differs))
