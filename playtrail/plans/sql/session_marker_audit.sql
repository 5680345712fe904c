-- The logged sessions whose markers are missing, repeated or misplaced.
WITH marked AS (
    SELECT *, min(event_timestamp) FILTER (event_type = 'session_start') OVER logged AS opened,
           max(event_timestamp) FILTER (event_type = 'session_end') OVER logged AS closed
    FROM viewing_events WINDOW logged AS (PARTITION BY user_id, movie_id, session_id)
)
SELECT user_id, movie_id, session_id, count(*) AS event_count,
       count(*) FILTER (event_type = 'session_start') AS start_markers,
       count(*) FILTER (event_type = 'session_end') AS end_markers,
       count(*) FILTER (event_timestamp < opened) AS events_before_start,
       count(*) FILTER (event_timestamp > closed) AS events_after_end
FROM marked GROUP BY user_id, movie_id, session_id
HAVING start_markers <> 1 OR end_markers <> 1 OR events_before_start + events_after_end > 0
