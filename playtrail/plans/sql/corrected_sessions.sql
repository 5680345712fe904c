-- The received sessions, overwritten and completed by the sent ones; ids are left out.
WITH sessions AS (
    SELECT * EXCLUDE (turn)
    FROM (SELECT *, 1 AS turn FROM ({{received_sessions}})
          UNION ALL SELECT *, 2 FROM ({{sent_sessions}}))
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
    QUALIFY turn = max(turn) OVER (PARTITION BY user_id, movie_id, start_ts)
)
SELECT * EXCLUDE (runtime_min, max_position_sec) FROM ({{described_sessions}})
