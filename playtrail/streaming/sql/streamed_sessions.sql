-- The sessions table after streaming the topic into it; ids are left out.
WITH sessions AS (FROM ({{received_sessions}}) WHERE user_id IS NOT NULL AND movie_id IS NOT NULL)
SELECT * EXCLUDE (runtime_min, max_position_sec) FROM ({{described_sessions}})
