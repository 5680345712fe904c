-- Every two movies with at least two common viewers, in both directions.
WITH views AS (
    SELECT user_id, movie_id, count(*) OVER (PARTITION BY movie_id) AS viewers
    FROM (SELECT DISTINCT user_id, movie_id FROM viewing_events)
)
SELECT a.movie_id, b.movie_id AS similar_movie_id, count(*) AS common_viewers,
       a.viewers + b.viewers - count(*) AS all_viewers
FROM views a JOIN views b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
GROUP BY a.movie_id, b.movie_id, a.viewers, b.viewers HAVING count(*) >= 2
