-- Active users per week of first activity and week of activity, and cohort sizes.
WITH w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', "timestamp") AS DATE) AS week FROM activity_log
           WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL),
c AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY user_id),
s AS (SELECT cohort_week, count(*) AS n_cohort FROM c GROUP BY cohort_week)
SELECT cohort_week, week AS active_week, count(*) AS n_active, any_value(n_cohort) AS n_cohort
FROM w JOIN c USING (user_id) JOIN s USING (cohort_week) GROUP BY cohort_week, week
