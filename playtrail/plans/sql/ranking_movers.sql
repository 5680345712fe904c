-- Each date's top ten with their previous rank and their days in a row on the list.
WITH RECURSIVE ranking AS ({{daily_movie_ranking}}),
listed AS (FROM ranking WHERE rank <= 10),
runs AS (
    SELECT trend_date, movie_id, 1 AS days FROM listed
    UNION ALL
    SELECT listed.trend_date, listed.movie_id, days + 1
    FROM runs JOIN listed ON listed.movie_id = runs.movie_id
        AND listed.trend_date = runs.trend_date + 1
)
SELECT listed.*, earlier.rank AS previous_rank, earlier.rank - listed.rank AS rank_gain,
       (SELECT max(days) FROM runs
        WHERE runs.movie_id = listed.movie_id AND runs.trend_date = listed.trend_date
       ) AS streak_days
FROM listed LEFT JOIN ranking earlier
    ON earlier.movie_id = listed.movie_id AND earlier.trend_date = listed.trend_date - 1
