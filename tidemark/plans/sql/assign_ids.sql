-- Ids after the table maximum for every request in arrival order.
SELECT (SELECT max(id) FROM activity_log) + row_number() OVER (ORDER BY received_at, request_id) AS id,
       request_id, received_at
FROM incoming_activity
