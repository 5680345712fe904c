-- Each drill with the tallies of the events sent during it.
WITH copies AS (
    SELECT experiment_id, count(*) - count(received_at) AS sent, count(received_at) AS received,
           floor(max(epoch_us(received_at) - epoch_us(sent_at)) / 1e6) AS lag
    FROM failure_drills JOIN ({{traffic}})
        ON sent_at >= started_at AND (ended_at IS NULL OR sent_at < ended_at)
    GROUP BY experiment_id, user_id, movie_id, session_id, event_type, event_ts, position_sec
)
SELECT experiment_id, scenario, make_timestamp(epoch_us(started_at)) AS started_at,
       make_timestamp(epoch_us(ended_at)) AS ended_at,
       coalesce(sum(sent), 0)::BIGINT AS events_sent,
       coalesce(sum(received), 0)::BIGINT AS events_received,
       sum(greatest(received - sent, 0))::BIGINT AS duplicate_count,
       sum(greatest(sent - received, 0))::BIGINT AS lost_count,
       max(lag)::BIGINT AS max_lag_seconds, notes
FROM failure_drills LEFT JOIN copies USING (experiment_id) GROUP BY ALL
