-- The sessions of the event log, each with its greatest title.
WITH timed AS ({{timed_log}})
SELECT user_id, movie_id, min(event_time) AS start_ts, max(event_time) AS end_ts,
       count(*) AS event_count, bool_or(event_type = 'complete') AS completed,
       max(position_sec) AS max_position_sec, max(movie_title) AS movie_title
FROM ({{numbered_events}})
GROUP BY user_id, movie_id, session_no
