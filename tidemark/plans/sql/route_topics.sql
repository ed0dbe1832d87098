-- Topic and primary key of every change.
SELECT 'shop.' || source_db || '.' || source_table AS topic, coalesce(after_id, before_id) AS key_id, seq, op
FROM change_events
