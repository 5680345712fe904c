-- How often each optional column is null, per date.
WITH flags AS (
    SELECT event_time::DATE AS event_date,
           COLUMNS(* EXCLUDE (event_id, user_id, movie_id, session_id, event_type, event_time))
               IS NULL
    FROM ({{timed_log}})
)
SELECT event_date, column_name, count(*) AS row_count, count(*) FILTER (is_null) AS null_count,
       null_count / row_count AS null_share
FROM flags UNPIVOT (is_null FOR column_name IN (COLUMNS(* EXCLUDE (event_date))))
GROUP BY event_date, column_name
