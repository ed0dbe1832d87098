-- Requests that arrived more than once.
SELECT request_id, count(*) AS n_rows, count(DISTINCT received_at) AS n_distinct_received,
       min(received_at) AS first_received, max(received_at) AS last_received,
       count(DISTINCT (user_id, product_id, event_type, event_time)) = 1 AS same_content
FROM incoming_activity GROUP BY request_id HAVING count(*) > 1
