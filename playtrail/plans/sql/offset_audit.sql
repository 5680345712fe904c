-- The runs of offsets that were skipped or read again.
WITH offsets AS (
    SELECT topic_partition, topic_offset, count(*) AS n FROM topic_messages GROUP BY ALL
)
SELECT topic_partition, 'skipped' AS problem,
       lag(topic_offset) OVER (PARTITION BY topic_partition ORDER BY topic_offset) + 1
           AS first_offset,
       topic_offset - 1 AS last_offset, 0::BIGINT AS read_count
FROM offsets QUALIFY first_offset <= last_offset
UNION ALL
SELECT topic_partition, 'reread', min(topic_offset), max(topic_offset), sum(n)::BIGINT
FROM (SELECT *,
             topic_offset - rank() OVER (PARTITION BY topic_partition ORDER BY topic_offset) AS run
      FROM offsets WHERE n > 1)
GROUP BY topic_partition, run
