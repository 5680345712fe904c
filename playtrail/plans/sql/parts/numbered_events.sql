-- The rows of the caller's `timed` that have a time, with the number of their session.
SELECT *, sum(opens) OVER (PARTITION BY user_id, movie_id ORDER BY event_time) AS session_no
FROM (
    SELECT *, coalesce(epoch_us(event_time) - lag(epoch_us(event_time))
                  OVER (PARTITION BY user_id, movie_id ORDER BY event_time) > 1800000000,
              true)::INTEGER AS opens
    FROM timed WHERE event_time IS NOT NULL
)
