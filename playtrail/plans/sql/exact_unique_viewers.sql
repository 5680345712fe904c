-- The true numbers that the viewer sketches estimate.
SELECT grain, date_trunc(grain, event_time)::DATE AS period_start,
       coalesce(genre, 'unknown') AS genre, count(*) AS event_count,
       count(DISTINCT user_id) AS viewers
FROM ({{timed_log}}), unnest(['day', 'week', 'month']) grains (grain)
GROUP BY ALL
