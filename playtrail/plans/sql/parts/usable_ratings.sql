-- The distinct ratings with a user, a movie, stars on the scale and a time.
SELECT DISTINCT * FROM user_ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5
  AND epoch_sec BETWEEN 0 AND 253402300799
