-- The watched movies that are unlisted or whose events disagree with the catalog.
SELECT e.movie_id, movies.title IS NOT NULL AS is_listed, count(*) AS event_count,
       count(*) FILTER (movie_title <> movies.title) AS title_mismatches,
       count(e.genre) FILTER (movies.title IS NOT NULL AND known.genre IS NULL) AS genre_mismatches
FROM viewing_events e
LEFT JOIN ({{prepare_movies}}) movies USING (movie_id)
LEFT JOIN ({{movie_genres}}) known ON known.movie_id = e.movie_id AND known.genre = e.genre
GROUP BY e.movie_id, movies.title
HAVING NOT is_listed OR title_mismatches + genre_mismatches > 0
