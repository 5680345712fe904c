-- The ten most played movies of every six hours that begin on the hour.
WITH plays AS (
    SELECT date_trunc('hour', event_time) - to_hours(back) AS period_start, movie_id,
           count(*) AS play_count
    FROM ({{timed_log}}), range(6) hours (back) WHERE event_type = 'play' GROUP BY ALL
)
SELECT *, period_start + INTERVAL 6 HOUR AS period_end,
       row_number()
           OVER (PARTITION BY period_start ORDER BY play_count DESC, movie_id)::INT AS place
FROM plays QUALIFY place <= 10
