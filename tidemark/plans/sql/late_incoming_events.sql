-- Late arrivals per day of receipt.
SELECT CAST(received_at AS DATE) AS day, count(*) AS n_rows,
  count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_time) > 3600000000) AS n_late,
  count(*) FILTER (WHERE event_time IS NULL) AS n_no_time,
  CAST(max(trunc((epoch_us(received_at) - epoch_us(event_time)) / 1000000.0)) AS BIGINT) AS max_delay_s
FROM incoming_activity GROUP BY ALL
