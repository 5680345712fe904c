-- Each user's last usable rating of each movie.
FROM ({{usable_ratings}})
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY epoch_sec DESC, rating DESC) = 1
