-- The rows per table that name a movie which the catalog lacks.
SELECT table_name, movie_id, count(*) AS orphan_rows
FROM (SELECT 'catalog_links' AS table_name, movie_id FROM catalog_links
      UNION ALL SELECT 'metadata_fetches', movie_id FROM metadata_fetches
      UNION ALL SELECT 'user_tags', movie_id FROM user_tags
      UNION ALL SELECT 'user_ratings', movie_id FROM user_ratings)
ANTI JOIN ({{prepare_movies}}) USING (movie_id)
WHERE movie_id IS NOT NULL GROUP BY ALL
