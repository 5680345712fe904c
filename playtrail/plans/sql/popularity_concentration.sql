-- The events that fall on each top percentage of the movies.
WITH ranked AS (
    SELECT row_number() OVER best AS movie_count, sum(count(*)) OVER best AS events,
           count(*) OVER () AS movies
    FROM viewing_events GROUP BY movie_id WINDOW best AS (ORDER BY count(*) DESC, movie_id)
)
SELECT top_percent::INTEGER AS top_percent, movie_count, events::BIGINT AS event_count,
       events / (SELECT count(*) FROM viewing_events) AS event_share
FROM range(1, 101) percents (top_percent)
JOIN ranked ON movie_count = (movies * top_percent + 99) // 100
