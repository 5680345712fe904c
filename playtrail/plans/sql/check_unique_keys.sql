-- The repeated keys of the raw inputs, with their rows and distinct contents.
WITH keyed (table_name, key_text, content) AS (
    SELECT 'event_csv_rows',
           try_cast(regexp_extract(event_id, '^ *([+-]?\d+) *$', 1) AS BIGINT)::VARCHAR,
           [user_id, movie_id, movie_title, genre, session_id, event_type, event_timestamp,
            position_sec, segment_index, duration_sec, session_seq, total_sessions, device,
            tag_value, value]
    FROM event_csv_rows
    UNION ALL SELECT 'catalog_movies', movie_id::VARCHAR, [title, genres] FROM catalog_movies
    UNION ALL SELECT 'catalog_links', movie_id::VARCHAR, [imdb_id, tmdb_id] FROM catalog_links
    UNION ALL SELECT 'user_ratings', user_id || ':' || movie_id,
                     [rating::VARCHAR, epoch_sec::VARCHAR] FROM user_ratings
)
SELECT table_name, key_text, count(*) AS row_count, count(DISTINCT content) AS variants
FROM keyed WHERE key_text IS NOT NULL GROUP BY ALL HAVING row_count > 1
