-- Per hour, the most sessions running at any session's start.
WITH sessions AS ({{sessionize}}),
starts AS (SELECT start_ts AS instant, count(*) AS started FROM sessions GROUP BY ALL),
levels AS (
    SELECT instant, started, count(*) AS running
    FROM starts JOIN sessions ON instant BETWEEN start_ts AND end_ts GROUP BY ALL
)
SELECT date_trunc('hour', instant) AS hour_start, sum(started)::BIGINT AS sessions_started,
       max(running) AS peak_sessions, first(instant ORDER BY running DESC, instant) AS peak_at
FROM levels GROUP BY ALL
