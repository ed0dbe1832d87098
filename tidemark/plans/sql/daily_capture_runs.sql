-- Ledger of daily runs: each publishes the changes first captured on its date.
WITH f AS (
  SELECT source_db, source_table, CASE WHEN op = 'd' THEN before_id ELSE after_id END AS k, seq, op,
         CAST(make_timestamp(ts_ms * 1000) AS DATE) AS run_date FROM change_events
), days AS (
  SELECT run_date, count(*) AS n_rows, max(max(seq)) OVER (ORDER BY run_date) AS end_seq,
         max(max(seq)) OVER (ORDER BY run_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS start_seq
  FROM f GROUP BY run_date
), firsts AS (SELECT source_db, source_table, k, seq, op, min(run_date) AS run_date FROM f GROUP BY ALL)
SELECT run_date, start_seq, end_seq, any_value(n_rows) AS n_rows, count(firsts.op) AS n_published,
       count(*) FILTER (WHERE firsts.seq <= start_seq) AS n_late
FROM days LEFT JOIN firsts USING (run_date) GROUP BY run_date, start_seq, end_seq
