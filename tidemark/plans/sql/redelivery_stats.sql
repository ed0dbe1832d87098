-- Rows, distinct changes, extra copies and most copies per binlog file.
WITH ident AS (
  SELECT source_file, CASE WHEN op = 'd' THEN before_id ELSE after_id END AS k, seq, op, count(*) AS c
  FROM change_events GROUP BY ALL
)
SELECT source_file AS file, CAST(sum(c) AS BIGINT) AS n_rows, count(*) AS n_changes,
       CAST(sum(c) - count(*) AS BIGINT) AS n_extra, CAST(max(c) AS BIGINT) AS max_copies
FROM ident GROUP BY source_file
