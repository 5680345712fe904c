-- Per event date: events sent, received, duplicated and lost, and those in its sessions.
WITH copies AS (
    SELECT event_time::DATE AS event_date, count(*) - count(received_at) AS sent,
           count(received_at) AS received
    FROM ({{traffic}}) WHERE event_time IS NOT NULL
    GROUP BY user_id, movie_id, session_id, event_type, event_time, position_sec
)
SELECT event_date, sum(sent)::BIGINT AS events_sent, sum(received)::BIGINT AS events_received,
       sum(greatest(received - sent, 0))::BIGINT AS duplicate_count,
       sum(greatest(sent - received, 0))::BIGINT AS lost_count,
       (SELECT coalesce(sum(event_count), 0) FROM ({{received_sessions}})
        WHERE start_ts::DATE = event_date)::BIGINT AS session_events
FROM copies GROUP BY event_date
