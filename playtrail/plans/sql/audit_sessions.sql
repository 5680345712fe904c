-- The sessions that only the sent or only the received events give.
WITH expected AS (SELECT * EXCLUDE (max_position_sec) FROM ({{sent_sessions}})),
actual AS (SELECT * EXCLUDE (max_position_sec) FROM ({{received_sessions}}))
SELECT 'missing' AS status, * FROM (FROM expected EXCEPT ALL FROM actual)
UNION ALL
SELECT 'surplus', * FROM (FROM actual EXCEPT ALL FROM expected)
