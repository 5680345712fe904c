-- Logged sessions by the device and genre of their first event, with all subtotals.
WITH sessions AS (
    SELECT user_id, coalesce(nullif(lower(trim(device, ' ')), ''), 'unknown') AS device,
           coalesce(nullif(genre, ''), 'unknown') AS genre,
           bool_or(event_type = 'complete') OVER logged AS completed
    FROM viewing_events WINDOW logged AS (PARTITION BY user_id, movie_id, session_id)
    QUALIFY row_number() OVER (logged ORDER BY event_timestamp, event_id) = 1
)
SELECT ['device_genre', 'device', 'genre', 'total'][grouping(device, genre) + 1] AS level,
       device, genre, count(*) AS session_count, count(DISTINCT user_id) AS viewers,
       count(*) FILTER (completed) / count(*) AS completed_share
FROM sessions GROUP BY CUBE (device, genre) HAVING session_count > 0
