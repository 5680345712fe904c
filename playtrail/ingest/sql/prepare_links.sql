-- The first link row of each known movie.
SELECT movie_id, nullif(imdb_id, '') AS imdb_id, nullif(tmdb_id, '') AS tmdb_id
FROM catalog_links
WHERE movie_id IN (SELECT movie_id FROM catalog_movies WHERE title <> '')
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY row_id) = 1
