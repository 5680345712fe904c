-- The event log, unchanged.
SELECT * RENAME (event_time AS event_timestamp) FROM ({{timed_log}})
