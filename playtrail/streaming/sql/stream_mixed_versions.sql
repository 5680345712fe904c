-- The messages of either version that have a user, a movie and a time.
SELECT receipt_id, schema_version, user_id, movie_id, session_id, event_type, event_time,
       position_sec
FROM ({{decode_events}})
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND event_time IS NOT NULL
