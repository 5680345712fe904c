-- Sessions and completed sessions per date and genre.
SELECT start_ts::DATE AS trend_date, genre, count(*) AS session_count,
       count(*) FILTER (completed) AS completed_sessions,
       completed_sessions / session_count AS completed_share
FROM ({{sessionize}}) JOIN ({{movie_genres}}) USING (movie_id)
GROUP BY trend_date, genre
