-- Raw requests conformed: ids trimmed of ASCII white space and cast strictly.
WITH t AS (
  SELECT request_id, event_type, event_time,
    trim(user_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS u,
    trim(product_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS p
  FROM incoming_activity
)
SELECT request_id,
  CASE WHEN regexp_full_match(u, '[+-]?[0-9]+') THEN TRY_CAST(u AS BIGINT) END AS user_id,
  CASE WHEN regexp_full_match(p, '[+-]?[0-9]+') THEN TRY_CAST(p AS BIGINT) END AS product_id,
  event_type, event_time AS "timestamp"
FROM t
