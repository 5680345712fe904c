-- The published events that no message confirmed within ten minutes.
WITH timely AS (
    FROM ({{decode_messages}}) JOIN topic_messages USING (receipt_id)
    WHERE epoch_us(received_at) - epoch_us(sent_at) <= 600000000
)
SELECT send_id, user_id, movie_id, event_ts, make_timestamp(epoch_us(sent_at)) AS sent_at
FROM sent_events ANTI JOIN timely USING (user_id, movie_id, event_ts, sent_at)
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND event_ts IS NOT NULL
