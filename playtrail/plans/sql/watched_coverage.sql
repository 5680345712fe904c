-- Seconds played and covered per user and movie, from how often each piece was played.
WITH stretches AS (
    SELECT user_id, movie_id, lag(position_sec) OVER logged AS from_sec, position_sec AS to_sec
    FROM viewing_events WHERE position_sec >= 0
    WINDOW logged AS (PARTITION BY user_id, movie_id, session_id ORDER BY event_timestamp, event_id)
    QUALIFY to_sec > from_sec AND lag(event_type) OVER logged <> 'pause' AND event_type <> 'seek'
), edges AS (
    SELECT user_id, movie_id, unnest([from_sec, to_sec]) AS sec, unnest([1, -1]) AS change
    FROM stretches
), pieces AS (
    SELECT user_id, movie_id, lead(sec) OVER along - sec AS length,
           (sum(change) OVER along)::INTEGER AS plays
    FROM edges WINDOW along AS (PARTITION BY user_id, movie_id ORDER BY sec)
), pairs AS (
    SELECT user_id, movie_id, max(duration_sec) AS duration FROM viewing_events GROUP BY ALL
)
SELECT user_id, movie_id, coalesce(sum(length * plays), 0)::DECIMAL(20, 1) AS played_sec,
       coalesce(sum(length) FILTER (plays > 0), 0)::DECIMAL(20, 1) AS covered_sec,
       CASE WHEN duration > 0 THEN least(covered_sec::DOUBLE / duration, 1) END AS coverage
FROM pairs LEFT JOIN pieces USING (user_id, movie_id)
GROUP BY user_id, movie_id, duration
