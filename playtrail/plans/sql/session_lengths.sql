-- The lengths in whole seconds of all sessions of each movie.
SELECT movie_id, list((epoch_us(end_ts) - epoch_us(start_ts)) // 1000000) AS lengths_sec
FROM ({{sessionize}}) GROUP BY movie_id
