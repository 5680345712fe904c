-- The gaps of a second or more between neighbouring events of one user and movie.
SELECT (epoch_us(event_timestamp) - lag(epoch_us(event_timestamp))
           OVER (PARTITION BY user_id, movie_id ORDER BY event_timestamp)) / 1e6 AS gap_sec
FROM viewing_events QUALIFY gap_sec >= 1
