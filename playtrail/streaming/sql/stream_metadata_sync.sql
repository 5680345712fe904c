-- Each movie's latest fetch, unless that removed it.
SELECT movie_id, tmdb_id, runtime_min, release_date, poster_path, overview, popularity,
       make_timestamp(epoch_us(fetched_at)) AS fetched_at
FROM metadata_fetches
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
    AND is_removed IS NOT TRUE
