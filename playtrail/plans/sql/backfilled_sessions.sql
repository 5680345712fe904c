-- The sessions table after a backfill from the event log; ids are left out.
WITH sessions AS ({{sessionize}})
SELECT * EXCLUDE (runtime_min, max_position_sec) FROM ({{described_sessions}})
