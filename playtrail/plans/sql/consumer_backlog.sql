-- Per partition and hour, the most messages waiting when a wait begins.
WITH waits AS (
    SELECT topic_partition, epoch_us(min(sent_at)) AS since, epoch_us(min(received_at)) AS till
    FROM topic_messages GROUP BY topic_partition, topic_offset HAVING till > since
), starts AS (SELECT topic_partition, since AS instant, count(*) AS begun FROM waits GROUP BY ALL),
levels AS (
    SELECT starts.topic_partition, make_timestamp(instant) AS moment, begun, count(*) AS backlog
    FROM starts JOIN waits
        ON waits.topic_partition = starts.topic_partition AND since <= instant AND instant < till
    GROUP BY ALL
)
SELECT topic_partition, date_trunc('hour', moment) AS hour_start, sum(begun)::BIGINT AS waits_begun,
       max(backlog) AS peak_backlog, first(moment ORDER BY backlog DESC, moment) AS peak_at
FROM levels GROUP BY ALL
