-- The activity table without the changes of log files 71 to 77.
WITH RECURSIVE changes AS (
  SELECT DISTINCT *, CASE WHEN op = 'd' THEN before_id ELSE after_id END AS k FROM change_events
), ranged AS (SELECT * FROM changes WHERE seq >= 710000000000000 AND seq < 780000000000000), links AS (
  SELECT d.k AS a, c.k AS b FROM ranged d JOIN ranged c ON d.seq = c.seq AND d.op = 'd' AND c.op = 'c'
), both_ways AS (SELECT a, b FROM links UNION SELECT b, a FROM links), kept(k) AS (
  SELECT k FROM ranged WHERE k IN (SELECT k FROM changes WHERE seq >= 780000000000000)
  UNION
  SELECT b FROM kept JOIN both_ways ON a = kept.k
), first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY seq, op <> 'd') AS place FROM ranged WHERE k NOT IN (SELECT k FROM kept)) WHERE place = 1
), newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY seq DESC, op = 'd') AS place FROM changes WHERE seq > 610000000000000) WHERE place = 1
), current AS (
  SELECT * FROM activity_log WHERE id NOT IN (SELECT k FROM newest)
  UNION ALL
  SELECT after_id, after_user_id, after_product_id, after_product_name, after_product_price, after_event_type, after_timestamp FROM newest WHERE op <> 'd'
)
SELECT *, false AS rolled_back FROM current WHERE id NOT IN (SELECT k FROM first)
UNION ALL
SELECT before_id, before_user_id, before_product_id, before_product_name, before_product_price, before_event_type, before_timestamp, true FROM first WHERE op <> 'c'
