-- Updates per binlog file and column that changed the column.
WITH u AS (SELECT DISTINCT * FROM change_events WHERE op = 'u'),
cols AS (
  SELECT source_file, 'user_id' AS "column" FROM u WHERE before_user_id IS DISTINCT FROM after_user_id
  UNION ALL SELECT source_file, 'product_id' FROM u WHERE before_product_id IS DISTINCT FROM after_product_id
  UNION ALL SELECT source_file, 'product_name' FROM u WHERE before_product_name IS DISTINCT FROM after_product_name
  UNION ALL SELECT source_file, 'product_price' FROM u WHERE before_product_price IS DISTINCT FROM after_product_price
  UNION ALL SELECT source_file, 'event_type' FROM u WHERE before_event_type IS DISTINCT FROM after_event_type
  UNION ALL SELECT source_file, 'timestamp' FROM u WHERE before_timestamp IS DISTINCT FROM after_timestamp
)
SELECT source_file AS file, "column", count(*) AS n_updates FROM cols GROUP BY ALL
