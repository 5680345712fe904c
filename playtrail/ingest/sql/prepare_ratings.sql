-- The complete ratings of known movies that fit one decimal.
SELECT * FROM (
    SELECT user_id, movie_id, try_cast(rating::VARCHAR AS DECIMAL(2, 1)) AS rating,
           make_timestamp(epoch_sec * 1000000) AS rated_at
    FROM user_ratings
    WHERE user_id IS NOT NULL AND epoch_sec BETWEEN 0 AND 253402300799
      AND movie_id IN (SELECT movie_id FROM catalog_movies WHERE title <> '')
)
WHERE rating IS NOT NULL
