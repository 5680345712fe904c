-- The sessions of the published events by user alone.
WITH timed AS (
    SELECT * REPLACE (0 AS movie_id) FROM ({{timed_sent_events}}) WHERE user_id IS NOT NULL
)
SELECT * EXCLUDE (movie_id, max_position_sec), true AS is_closed FROM ({{gap_sessions}})
