-- Per candidate retention, the messages that expire unread and the most bytes held at once.
WITH messages AS (
    SELECT epoch_us(min(received_at)) - epoch_us(min(sent_at)) AS wait,
           floor(epoch_us(min(sent_at)) / 3.6e9) AS sent_hour,
           coalesce(max(strlen(payload)), 0) AS size
    FROM topic_messages GROUP BY topic_partition, topic_offset
), hourly AS (SELECT sent_hour, sum(size) AS size FROM messages GROUP BY ALL),
candidates AS (FROM unnest([1, 3, 6, 12, 24, 72, 168]) given (retention_hours)),
held AS (
    SELECT retention_hours, latest.sent_hour, sum(kept.size) AS size
    FROM candidates, hourly latest, hourly kept
    WHERE latest.sent_hour - kept.sent_hour BETWEEN 0 AND retention_hours - 1
    GROUP BY ALL
), losses AS (
    SELECT retention_hours, count(wait) AS message_count,
           count(*) FILTER (wait > retention_hours * 3600000000) AS expired_messages
    FROM candidates LEFT JOIN messages ON true GROUP BY ALL
)
SELECT losses.*, coalesce(max(size), 0)::BIGINT AS peak_bytes,
       expired_messages / nullif(message_count, 0) AS expired_share
FROM losses LEFT JOIN held USING (retention_hours) GROUP BY ALL
