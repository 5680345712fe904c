-- The viewers who get through each tenth of each movie.
WITH furthest AS (
    SELECT movie_id, max(position_sec) AS reach, max(duration_sec)::BIGINT AS duration
    FROM viewing_events GROUP BY user_id, movie_id HAVING reach IS NOT NULL AND duration > 0
)
SELECT movie_id, mark::INTEGER AS percent_mark, count(*) AS viewers,
       count(*) FILTER (reach * 100 >= duration * mark) AS reached,
       reached / viewers AS reached_share
FROM furthest, range(10, 101, 10) marks (mark)
GROUP BY movie_id, mark
