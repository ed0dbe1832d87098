-- Client event times with the fraction of a second dropped.
SELECT request_id, received_at, event_time, date_trunc('second', event_time) AS event_second FROM incoming_activity
