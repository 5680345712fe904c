-- The sessions of all published events, with the last week in which each got an event.
WITH timed AS (FROM ({{timed_sent_events}}) WHERE user_id IS NOT NULL AND movie_id IS NOT NULL)
SELECT user_id, movie_id, min(event_time) AS start_ts, max(event_time) AS end_ts,
       count(*) AS event_count, count(*) FILTER (event_type = 'complete') > 0 AS completed,
       max(position_sec) AS max_position_sec,
       date_trunc('week', make_timestamp(epoch_us(max(sent_at))))::DATE AS last_increment
FROM ({{numbered_events}})
GROUP BY user_id, movie_id, session_no
