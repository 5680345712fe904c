-- The complete tags of known movies.
SELECT user_id, movie_id, tag, make_timestamp(epoch_sec * 1000000) AS tagged_at
FROM user_tags
WHERE user_id IS NOT NULL AND tag <> '' AND epoch_sec BETWEEN 0 AND 253402300799
  AND movie_id IN (SELECT movie_id FROM catalog_movies WHERE title <> '')
