-- Records whose database and table match the include lists.
WITH t AS (
  SELECT topic, "partition", "offset", split_part(topic, '.', 2) AS db,
         substr(topic, length(split_part(topic, '.', 1)) + length(split_part(topic, '.', 2)) + 3) AS tbl
  FROM topic_records
)
SELECT topic, "partition", "offset" FROM t
WHERE (regexp_full_match(db, 'shop_kr', 'i') OR regexp_full_match(db, 'shop_staging', 'i'))
  AND (regexp_full_match(db || '.' || tbl, 'shop_kr\.user_activity_log', 'i')
       OR regexp_full_match(db || '.' || tbl, 'shop_staging\..*', 'i'))
