-- Ratings by how much of the movie had been watched at the time.
WITH banded AS (
    SELECT r.user_id, rating,
           CASE WHEN count(event_id) = 0 THEN 'unwatched'
                WHEN max(position_sec) IS NULL OR coalesce(max(duration_sec), 0) <= 0 THEN 'unknown'
                WHEN max(position_sec) < 0.25 * max(duration_sec) THEN 'sampled'
                WHEN max(position_sec) < 0.9 * max(duration_sec) THEN 'partial'
                ELSE 'finished' END AS band
    FROM ({{usable_ratings}}) r
    LEFT JOIN viewing_events e ON e.user_id = r.user_id AND e.movie_id = r.movie_id
        AND epoch_us(event_timestamp) <= epoch_sec * 1000000
    GROUP BY r.user_id, r.movie_id, rating, epoch_sec
)
SELECT band, count(*) AS rating_count, count(DISTINCT user_id) AS raters, avg(rating) AS mean_rating
FROM banded GROUP BY band
