-- Logged and published events in one layout.
SELECT 2 AS schema_version, * FROM ({{timed_log}})
UNION ALL BY NAME
SELECT 1 AS schema_version, user_id, movie_id, session_id, event_type, event_time,
       try_cast(position_sec AS DECIMAL(10, 1)) AS position_sec
FROM ({{timed_sent_events}})
