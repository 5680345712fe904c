-- The share of its movie's runtime that each session reached.
WITH sessions AS ({{sessionize}})
SELECT user_id, movie_id, start_ts, max_position_sec, runtime_min::INTEGER AS runtime_min,
       completion_rate
FROM ({{described_sessions}})
