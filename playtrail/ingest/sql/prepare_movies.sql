-- The first titled row of each movie, with its genres as a list.
SELECT movie_id, title, nullif(genres, '') AS genres,
       CASE WHEN genres = '(no genres listed)' THEN []
            WHEN genres <> '' THEN string_split(genres, '|') END AS genre_list
FROM catalog_movies
WHERE movie_id IS NOT NULL AND title <> ''
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY row_id) = 1
