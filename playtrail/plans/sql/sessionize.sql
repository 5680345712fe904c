-- The sessions of the event log.
WITH timed AS ({{timed_log}}) {{gap_sessions}}
