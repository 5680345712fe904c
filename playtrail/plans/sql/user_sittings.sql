-- Sessions by user alone, with the movies that they touch.
WITH timed AS (SELECT * REPLACE (0 AS movie_id), movie_id AS movie FROM ({{timed_log}}))
SELECT user_id, min(event_time) AS start_ts, max(event_time) AS end_ts, count(*) AS event_count,
       count(DISTINCT movie) AS movie_count,
       count(DISTINCT movie) FILTER (event_type = 'complete') AS completed_movies,
       first(movie ORDER BY event_time, event_id) AS first_movie_id,
       last(movie ORDER BY event_time, event_id) AS last_movie_id
FROM ({{numbered_events}})
GROUP BY user_id, session_no
