-- Distinct users in the 1, 7 and 28 days up to each date, with new and returning ones.
WITH days AS (SELECT DISTINCT user_id, event_time::DATE AS day FROM ({{timed_log}})),
visits AS (SELECT *, day - lag(day) OVER (PARTITION BY user_id ORDER BY day) AS away FROM days)
SELECT activity_date, count(*) FILTER (day = activity_date) AS active_1d,
       count(DISTINCT user_id) FILTER (day > activity_date - 7) AS active_7d,
       count(DISTINCT user_id) AS active_28d,
       count(*) FILTER (day = activity_date AND away IS NULL) AS new_users,
       count(*) FILTER (day = activity_date AND away > 7) AS returning_users
FROM (SELECT DISTINCT day AS activity_date FROM days)
JOIN visits ON day BETWEEN activity_date - 27 AND activity_date
GROUP BY activity_date
