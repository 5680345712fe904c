-- The event log with its time as event_time, in UTC whatever the session's zone.
SELECT * EXCLUDE (event_timestamp), make_timestamp(epoch_us(event_timestamp)) AS event_time
FROM viewing_events
