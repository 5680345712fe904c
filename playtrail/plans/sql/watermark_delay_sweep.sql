-- Per candidate delay, the events behind the watermark and those that it drops.
WITH late AS (
    SELECT max(event_ts) OVER (ORDER BY sent_at, send_id) - event_ts AS lateness
    FROM sent_events WHERE event_ts BETWEEN 0 AND 253402300799
)
SELECT delay_sec, count(lateness) AS event_count,
       count(*) FILTER (lateness > delay_sec) AS behind_events,
       count(*) FILTER (lateness >= delay_sec + 1800) AS dropped_events,
       dropped_events / nullif(event_count, 0) AS dropped_share
FROM unnest([0, 60, 600, 1800, 3600, 21600, 86400]) delays (delay_sec) LEFT JOIN late ON true
GROUP BY delay_sec
