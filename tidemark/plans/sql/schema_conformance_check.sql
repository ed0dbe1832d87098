-- Row images whose field names differ from the version in force.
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
), h AS (SELECT DISTINCT db, "table", seq, version, column_names FROM schema_history),
imgs AS (
  SELECT d.topic, d."partition", d."offset", d.db, d."table", d.seq, i.image,
         json_keys(CASE WHEN i.image = 'before' THEN env.e -> '$.before' ELSE env.e -> '$.after' END) AS names
  FROM decoded d JOIN env ON env.topic = d.topic AND env."partition" = d."partition" AND env."offset" = d."offset",
       (VALUES ('before'), ('after')) i(image)
  WHERE json_type(CASE WHEN i.image = 'before' THEN env.e -> '$.before' ELSE env.e -> '$.after' END) = 'OBJECT'
), m AS (
  SELECT imgs.*, h.version, h.column_names,
         row_number() OVER (PARTITION BY imgs.topic, imgs."partition", imgs."offset", imgs.image ORDER BY h.seq DESC NULLS LAST) AS rn
  FROM imgs LEFT JOIN h ON h.db = imgs.db AND h."table" = imgs."table" AND h.seq <= imgs.seq
), c AS (
  SELECT topic, "partition", "offset", image, version IS NULL AS no_version,
         list_sort(list_filter(names, lambda x: NOT list_contains(coalesce(column_names, []::VARCHAR[]), x))) AS extra_fields,
         list_sort(list_filter(coalesce(column_names, []::VARCHAR[]), lambda x: NOT list_contains(names, x))) AS missing_fields
  FROM m WHERE rn = 1
)
SELECT * FROM c WHERE no_version OR len(extra_fields) > 0 OR len(missing_fields) > 0
