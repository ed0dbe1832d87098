-- Every change as a record on its table's topic.
SELECT 'shop.shop.user_activity_log' AS topic, CASE WHEN op = 'd' THEN before_id ELSE after_id END AS key_id, seq, op
FROM change_events
