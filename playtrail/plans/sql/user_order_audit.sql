-- Per key, the messages that are stored behind one that was sent later.
WITH setbacks AS (
    SELECT *, epoch_us(max(sent_at) OVER (
                  PARTITION BY message_key, topic_partition ORDER BY topic_offset))
              - epoch_us(sent_at) AS setback
    FROM ({{dedup_first_wins}}) WHERE message_key IS NOT NULL
)
SELECT message_key, count(*) AS message_count, count(DISTINCT topic_partition) AS partition_count,
       count(*) FILTER (setback > 0) AS out_of_order, max(setback) / 1e6 AS max_setback_sec
FROM setbacks GROUP BY message_key
