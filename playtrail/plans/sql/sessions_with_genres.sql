-- The sessions of the event log with their movie's genres; ids are left out.
WITH sessions AS ({{sessionize}})
SELECT * EXCLUDE (runtime_min, completion_rate) FROM ({{described_sessions}})
