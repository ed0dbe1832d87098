-- One row per change identity (database, table, key, position, op).
SELECT DISTINCT ON (source_db, source_table, CASE WHEN op = 'd' THEN before_id ELSE after_id END, seq, op)
  CASE WHEN op = 'd' THEN before_id ELSE after_id END AS key_id, seq, op, ts_ms,
  before_id, before_user_id, before_product_id, before_product_name, before_product_price, before_event_type,
  before_timestamp, after_id, after_user_id, after_product_id, after_product_name, after_product_price,
  after_event_type, after_timestamp
FROM change_events
