-- Each date's active users and those who are active again the next day.
WITH days AS (SELECT DISTINCT user_id, event_time::DATE AS day FROM ({{timed_log}}))
SELECT days.day AS activity_date, count(*) AS active_users,
       CASE WHEN days.day < (SELECT max(day) FROM days) THEN count(later.day) END AS retained_users,
       CASE WHEN days.day < (SELECT max(day) FROM days)
            THEN count(later.day) / count(*) END AS retention_rate
FROM days LEFT JOIN days later ON later.user_id = days.user_id AND later.day = days.day + 1
GROUP BY days.day
