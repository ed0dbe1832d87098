-- Every change record, plus a tombstone after each delete.
SELECT CASE WHEN op = 'd' THEN before_id ELSE after_id END AS key_id, seq, op, false AS tombstone FROM change_events
UNION ALL
SELECT before_id, seq, op, true FROM change_events WHERE op = 'd'
