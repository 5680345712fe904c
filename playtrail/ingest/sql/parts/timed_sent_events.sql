-- The published events with their event_time, null outside the years 1970 to 9999.
SELECT *, CASE WHEN event_ts BETWEEN 0 AND 253402300799
               THEN make_timestamp(event_ts * 1000000) END AS event_time
FROM sent_events
