-- Per drill, the messages of its period that were still unread at its end, and for how long.
WITH messages AS (
    SELECT min(sent_at) AS sent_at, min(received_at) AS received_at
    FROM topic_messages GROUP BY topic_partition, topic_offset
)
SELECT experiment_id, scenario, count(sent_at) AS message_count,
       CASE WHEN ended_at IS NOT NULL
            THEN count(*) FILTER (received_at > ended_at) END AS backlog_at_end,
       CASE WHEN ended_at IS NOT NULL
            THEN greatest(floor((epoch_us(max(received_at)) - epoch_us(ended_at)) / 1e6), 0)
       END::BIGINT AS recovery_seconds
FROM failure_drills LEFT JOIN messages
    ON sent_at >= started_at AND (ended_at IS NULL OR sent_at < ended_at)
GROUP BY experiment_id, scenario, ended_at
