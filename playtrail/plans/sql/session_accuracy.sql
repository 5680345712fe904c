-- The logged sessions counted by how gap-based sessions overlap them.
WITH logged AS ({{explicit_sessions}}),
touching AS (
    SELECT l.user_id, l.movie_id, l.session_id,
           (l.start_ts, l.end_ts, l.event_count) = (i.start_ts, i.end_ts, i.event_count) AS same,
           count(*) OVER (PARTITION BY i.user_id, i.movie_id, i.start_ts) > 1 AS shared
    FROM logged l JOIN ({{sessionize}}) i ON l.user_id = i.user_id AND l.movie_id = i.movie_id
        AND l.start_ts <= i.end_ts AND i.start_ts <= l.end_ts
), judged AS (
    SELECT session_id,
           CASE WHEN count(same) = 0 THEN 'missed' WHEN count(same) > 1 THEN 'split'
                WHEN bool_or(shared) THEN 'merged' WHEN bool_or(same) THEN 'exact'
                ELSE 'partial' END AS verdict
    FROM logged LEFT JOIN touching USING (user_id, movie_id, session_id)
    GROUP BY user_id, movie_id, session_id
)
SELECT verdict, count(session_id) AS session_count,
       session_count / nullif((SELECT count(*) FROM logged), 0) AS share
FROM unnest(['missed', 'split', 'merged', 'exact', 'partial']) verdicts (verdict)
LEFT JOIN judged USING (verdict)
GROUP BY verdict
