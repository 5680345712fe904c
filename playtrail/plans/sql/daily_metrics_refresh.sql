-- One line per date from the three daily tables.
SELECT activity_date AS trend_date,
       coalesce(sum(ranking.session_count), 0)::BIGINT AS session_count,
       count(movie_id) AS ranked_movies, first(movie_id ORDER BY rank, movie_id) AS top_movie_id,
       (SELECT count(*) FROM ({{daily_genre_trend}}) trend
        WHERE trend.trend_date = activity_date) AS genre_rows,
       active_users, retained_users
FROM ({{daily_retention}})
LEFT JOIN ({{daily_movie_ranking}}) ranking ON ranking.trend_date = activity_date
GROUP BY activity_date, active_users, retained_users
