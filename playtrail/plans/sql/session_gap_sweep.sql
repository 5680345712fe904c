-- Per candidate gap, its sessions and those that are exactly one logged session.
WITH gaps (gap_sec) AS (SELECT unnest([300, 600, 900, 1800, 3600, 7200])),
paused AS (
    SELECT user_id, movie_id, session_id, epoch_us(event_timestamp) AS micros,
           micros - lag(micros) OVER (PARTITION BY user_id, movie_id ORDER BY micros) AS pause,
           count(*) OVER (PARTITION BY user_id, movie_id, session_id) AS label_events
    FROM viewing_events
), numbered AS (
    SELECT *, count(*) FILTER (pause > gap_sec::BIGINT * 1000000)
                  OVER (PARTITION BY gap_sec, user_id, movie_id ORDER BY micros) AS session_no
    FROM paused, gaps
), sessions AS (
    SELECT gap_sec, count(*) AS events, max(micros) - min(micros) AS length,
           count(DISTINCT session_id) = 1 AND count(*) = max(label_events) AS is_match
    FROM numbered GROUP BY gap_sec, user_id, movie_id, session_no
)
SELECT gap_sec, count(events) AS session_count,
       count(*) FILTER (events = 1) AS single_event_sessions, avg(length) / 1e6 AS mean_length_sec,
       count(*) FILTER (is_match) AS exact_matches,
       exact_matches / nullif((SELECT count(*) FROM ({{explicit_sessions}})), 0) AS match_share
FROM gaps LEFT JOIN sessions USING (gap_sec)
GROUP BY gap_sec
