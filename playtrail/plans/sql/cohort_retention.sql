-- Weekly cohorts of first-time viewers in the weeks after.
WITH weeks AS (
    SELECT DISTINCT user_id, date_trunc('week', event_time)::DATE AS monday FROM ({{timed_log}})
), members AS (
    SELECT user_id, min(monday) AS cohort_week, count(*) OVER (PARTITION BY min(monday)) AS size
    FROM weeks GROUP BY user_id
)
SELECT cohort_week, ((monday - cohort_week) // 7)::INTEGER AS weeks_since, size AS cohort_size,
       count(*) AS active_users, count(*) / size AS retention_rate
FROM weeks JOIN members USING (user_id)
GROUP BY cohort_week, weeks_since, size
