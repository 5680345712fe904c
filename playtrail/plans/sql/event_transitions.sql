-- Which event type follows which within a logged session.
WITH steps AS (
    SELECT lag(event_type) OVER logged AS from_type, event_type AS to_type,
           epoch_us(event_timestamp) - lag(epoch_us(event_timestamp)) OVER logged AS wait
    FROM viewing_events
    WINDOW logged AS (PARTITION BY user_id, movie_id, session_id ORDER BY event_timestamp, event_id)
)
SELECT from_type, to_type, count(*) AS transition_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS share,
       avg(wait) / 1e6 AS mean_wait_sec
FROM steps WHERE wait IS NOT NULL GROUP BY from_type, to_type
