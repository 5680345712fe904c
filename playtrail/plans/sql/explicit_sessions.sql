-- Sessions by the log's own labels and markers.
SELECT user_id, movie_id, session_id,
       coalesce(min(event_time) FILTER (event_type = 'session_start'), min(event_time)) AS start_ts,
       coalesce(max(event_time) FILTER (event_type = 'session_end'), max(event_time)) AS end_ts,
       count(*) AS event_count, bool_or(event_type = 'complete') AS completed,
       CASE WHEN max(duration_sec) > 0 AND max(position_sec) IS NOT NULL THEN
           least(10000, (greatest(max(position_sec) * 10, 0)::BIGINT * 2000 + max(duration_sec))
                        // (max(duration_sec)::BIGINT * 2)) * 0.0001
       END::DECIMAL(5, 4) AS completion
FROM ({{timed_log}})
GROUP BY user_id, movie_id, session_id
