-- The sessions of the caller's `timed`.
SELECT user_id, movie_id, min(event_time) AS start_ts, max(event_time) AS end_ts,
       count(*) AS event_count, count(*) FILTER (event_type = 'complete') > 0 AS completed,
       max(position_sec) AS max_position_sec
FROM ({{numbered_events}})
GROUP BY user_id, movie_id, session_no
