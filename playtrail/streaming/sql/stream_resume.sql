-- All sessions; those that the watermark has passed by the gap are written.
SELECT *, end_ts + INTERVAL 1800 SECOND <= max(end_ts) OVER () - INTERVAL 600 SECOND AS is_written
FROM ({{received_sessions}})
