-- Each user's sessions, completion and rating on each movie.
WITH watched AS (
    SELECT user_id, movie_id, count(*)::INTEGER AS total_sessions,
           (((sum(completion) * 20000)::BIGINT + count(completion))
            // (2 * count(completion)) * 0.0001)::DECIMAL(5, 4) AS avg_completion,
           last(completion ORDER BY start_ts, session_id) AS last_completion,
           count(*) FILTER (completion >= 0.9) > 0 AS completed_fully,
           coalesce(max(start_ts) > min(start_ts) FILTER (completion >= 0.9), false) AS is_rewatch
    FROM ({{explicit_sessions}}) GROUP BY user_id, movie_id
), labels AS (
    SELECT user_id, movie_id, max(movie_title) AS movie_title, max(genre) AS genre
    FROM viewing_events GROUP BY user_id, movie_id
)
SELECT watched.*, movie_title, genre, rating::VARCHAR::DECIMAL(2, 1) AS user_rating
FROM watched JOIN labels USING (user_id, movie_id)
LEFT JOIN ({{latest_ratings}}) USING (user_id, movie_id)
