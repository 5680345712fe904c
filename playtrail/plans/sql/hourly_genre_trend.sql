-- Sessions and viewers per hour of the day and genre.
SELECT hour(start_ts)::INTEGER AS hour_of_day, genre, count(*) AS session_count,
       count(DISTINCT user_id) AS viewers,
       count(*) / sum(count(*)) OVER (PARTITION BY genre) AS share_of_genre
FROM ({{sessionize}}) JOIN ({{movie_genres}}) USING (movie_id)
GROUP BY hour_of_day, genre
