-- Each user's progress on each movie.
SELECT user_id, movie_id, count(*) AS event_count, min(event_time) AS first_ts,
       max(event_time) AS last_ts, max(position_sec) AS max_position_sec,
       last(position_sec ORDER BY event_time, event_id) FILTER (position_sec IS NOT NULL)
           AS last_position_sec,
       bool_or(event_type = 'complete') AS completed
FROM ({{timed_log}}) GROUP BY user_id, movie_id
