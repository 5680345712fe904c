-- Each movie's ten partners with the most similar audience.
SELECT movie_id, similar_movie_id, common_viewers, common_viewers / all_viewers AS similarity,
       row_number() OVER (PARTITION BY movie_id
           ORDER BY similarity DESC, common_viewers DESC, similar_movie_id)::INTEGER AS place
FROM ({{audience_overlaps}}) QUALIFY place <= 10
