-- Every movie with the latest fetch for its outside id, unless that removed it.
WITH latest AS (
    FROM metadata_fetches
    QUALIFY row_number() OVER (PARTITION BY tmdb_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT movies.movie_id, title, links.tmdb_id, runtime_min, release_date, poster_path, overview,
       popularity, make_timestamp(epoch_us(fetched_at)) AS fetched_at
FROM ({{prepare_movies}}) movies
LEFT JOIN ({{prepare_links}}) links USING (movie_id)
LEFT JOIN latest ON latest.tmdb_id = links.tmdb_id AND is_removed IS NOT TRUE
