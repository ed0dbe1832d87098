-- Highest position, distinct changes per op, and rows delivered, per table.
WITH ident AS (
  SELECT source_db, source_table, CASE WHEN op = 'd' THEN before_id ELSE after_id END AS k, seq, op,
         count(*) AS copies
  FROM change_events GROUP BY ALL
)
SELECT source_db AS db, source_table AS "table", max(seq) AS max_seq,
       count(*) FILTER (WHERE op = 'r') AS n_r, count(*) FILTER (WHERE op = 'c') AS n_c,
       count(*) FILTER (WHERE op = 'u') AS n_u, count(*) FILTER (WHERE op = 'd') AS n_d,
       CAST(sum(copies) AS BIGINT) AS n_delivered
FROM ident GROUP BY source_db, source_table
