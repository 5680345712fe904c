-- Per hour of receipt, how far reading trailed publishing.
SELECT date_trunc('hour', make_timestamp(epoch_us(received_at))) AS hour_start,
       count(*) AS message_count, max(lag)::BIGINT AS max_lag_seconds, avg(lag) AS mean_lag_seconds,
       count(*) FILTER (lag > 600) AS slow_messages
FROM (SELECT *, floor((epoch_us(received_at) - epoch_us(sent_at)) / 1e6) AS lag FROM topic_messages)
GROUP BY ALL
