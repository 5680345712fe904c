-- Every message as it was read.
SELECT receipt_id, message_key, payload, make_timestamp(epoch_us(sent_at)) AS sent_at
FROM topic_messages
