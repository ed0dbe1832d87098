-- The last record per topic, partition and exact key text, unless a tombstone.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS rn FROM topic_records
)
SELECT topic, "partition", "offset", key, value FROM r WHERE rn = 1 AND value IS NOT NULL
