-- The sessions of each platform, split at its own gap.
WITH paused AS (
    SELECT *, epoch_ms(event_time) - lag(epoch_ms(event_time))
                  OVER (PARTITION BY platform, user_id, movie_id ORDER BY event_time)
              > 1000 * CASE platform WHEN 'alder' THEN 1800 WHEN 'birch' THEN 900 ELSE 3600 END
              AS opens
    FROM ({{normalize_platforms}}) WHERE status = 'ok'
), numbered AS (
    SELECT *, count(*) FILTER (opens)
                  OVER (PARTITION BY platform, user_id, movie_id ORDER BY event_time) AS session_no
    FROM paused
)
SELECT platform, user_id, movie_id, min(event_time) AS start_ts, max(event_time) AS end_ts,
       count(*) AS event_count, count(*) FILTER (event_type = 'complete') > 0 AS completed
FROM numbered GROUP BY platform, user_id, movie_id, session_no
