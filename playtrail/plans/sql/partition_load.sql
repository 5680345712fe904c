-- Each partition's messages, bytes, busiest key and busiest minute.
WITH messages AS (
    SELECT *, count(message_key) OVER (PARTITION BY topic_partition, message_key) AS of_key,
           count(*) OVER (PARTITION BY topic_partition, date_trunc('minute', sent_at)) AS of_minute
    FROM ({{dedup_first_wins}})
)
SELECT topic_partition, count(*) AS message_count,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
       count(DISTINCT message_key) AS key_count,
       first(message_key ORDER BY of_key DESC, message_key) AS top_key,
       max(of_key) AS top_key_messages, max(of_minute) AS peak_per_minute,
       count(*) / avg(count(*)) OVER () AS load_ratio
FROM messages GROUP BY topic_partition
