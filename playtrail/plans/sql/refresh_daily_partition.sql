-- The ranking as of an early load, with one date recomputed from all events.
WITH early AS (
    WITH timed AS (FROM ({{timed_sent_events}}) WHERE sent_at < TIMESTAMPTZ '2024-02-24 18:00:00Z')
    {{gap_sessions}}
), sessions AS (
    FROM early WHERE start_ts::DATE <> DATE '2024-02-24'
    UNION ALL FROM ({{sent_sessions}}) WHERE start_ts::DATE = DATE '2024-02-24'
)
SELECT *, rank() OVER (PARTITION BY trend_date ORDER BY session_count DESC)::INTEGER AS rank
FROM (SELECT start_ts::DATE AS trend_date, movie_id, count(*) AS session_count
      FROM sessions WHERE user_id IS NOT NULL AND movie_id IS NOT NULL GROUP BY ALL)
