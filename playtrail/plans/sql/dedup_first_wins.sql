-- The first read of each message.
SELECT * REPLACE (make_timestamp(epoch_us(sent_at)) AS sent_at,
                  make_timestamp(epoch_us(received_at)) AS received_at)
FROM topic_messages
QUALIFY row_number() OVER (PARTITION BY topic_partition, topic_offset ORDER BY receipt_id) = 1
