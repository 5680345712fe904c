-- The caller's `sessions` with their movie's genres and runtime, and their completion rate.
SELECT sessions.*, genre_list, runtime_min,
       CASE WHEN runtime_min > 0 AND max_position_sec IS NOT NULL THEN
           least(1000, (greatest(max_position_sec * 10.0, 0)::BIGINT * 2000 + runtime_min * 600)
                       // (runtime_min * 1200)) * 0.001
       END::DECIMAL(4, 3) AS completion_rate
FROM sessions
LEFT JOIN ({{prepare_movies}}) USING (movie_id)
LEFT JOIN (
    SELECT movie_id, runtime_min::BIGINT AS runtime_min FROM metadata_fetches
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
) USING (movie_id)
