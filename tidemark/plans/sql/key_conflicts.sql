-- Inserted ids that repeat in the feed or already exist in the export.
WITH b AS (SELECT after_id AS id, count(*) AS n_batch FROM change_events WHERE op = 'c' GROUP BY after_id)
SELECT b.id, b.n_batch, a.id IS NOT NULL AS in_table
FROM b LEFT JOIN activity_log a ON a.id = b.id WHERE b.n_batch > 1 OR a.id IS NOT NULL
