-- The groups of movies that chains of similar audiences connect.
WITH RECURSIVE links AS MATERIALIZED (
    FROM ({{audience_overlaps}}) WHERE common_viewers * 10 >= all_viewers
), reached (origin, movie_id) AS (
    SELECT movie_id, movie_id FROM viewing_events
    UNION
    SELECT origin, similar_movie_id FROM reached JOIN links USING (movie_id)
    WHERE origin < similar_movie_id
)
SELECT movie_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY movie_id
