-- Runs of logged events of captured tables that the feed lacks, per table and log file.
WITH seen AS (SELECT DISTINCT source_db AS db, source_table AS "table", source_file AS log_name, source_pos AS pos FROM change_events),
e AS (
  SELECT b.db, b."table", b.log_name, b.pos, s.pos IS NOT NULL AS there
  FROM binlog_events b LEFT JOIN seen s USING (db, "table", log_name, pos)
  WHERE (b.db, b."table") IN (SELECT (db, "table") FROM seen)
), n AS (
  SELECT *, count(*) FILTER (WHERE there) OVER w AS run, max(pos) FILTER (WHERE there) OVER w AS stop_pos,
    min(pos) FILTER (WHERE there) OVER (PARTITION BY db, "table", log_name ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS resume_pos
  FROM e WINDOW w AS (PARTITION BY db, "table", log_name ORDER BY pos)
)
SELECT db, "table", log_name, min(pos) AS first_lost_pos, max(pos) AS last_lost_pos, count(*) AS n_lost,
  any_value(stop_pos) AS stop_pos, any_value(resume_pos) AS resume_pos
FROM n WHERE NOT there GROUP BY db, "table", log_name, run
