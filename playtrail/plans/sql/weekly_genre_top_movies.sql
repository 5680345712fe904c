-- Each week's five movies with the most viewers in every genre.
SELECT *, row_number()
              OVER (PARTITION BY week_start, genre ORDER BY viewers DESC, movie_id)::INT AS place
FROM (SELECT date_trunc('week', event_time)::DATE AS week_start, catalog.genre, movie_id, title,
             count(DISTINCT user_id) AS viewers
      FROM ({{timed_log}}) JOIN ({{movie_genres}}) catalog USING (movie_id) GROUP BY ALL)
QUALIFY place <= 5
