-- The sessions of the published events.
WITH timed AS ({{timed_sent_events}}) {{gap_sessions}}
