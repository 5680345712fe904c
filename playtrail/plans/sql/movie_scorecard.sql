-- Every catalog movie with its audience, ratings and taggers.
SELECT movie_id, title, audience.*, ratings.*, tags.*
FROM ({{prepare_movies}}) movies,
LATERAL (SELECT count(*) AS session_count, count(DISTINCT user_id) AS viewers,
                count(DISTINCT user_id) FILTER (completed) AS finishers
         FROM ({{sessionize}}) s WHERE s.movie_id = movies.movie_id) audience,
LATERAL (SELECT count(*) AS raters, avg(rating) AS mean_rating
         FROM ({{latest_ratings}}) r WHERE r.movie_id = movies.movie_id) ratings,
LATERAL (SELECT count(DISTINCT user_id) AS taggers
         FROM user_tags t WHERE t.movie_id = movies.movie_id AND tag <> '') tags
