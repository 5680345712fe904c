-- The published events as messages, numbered per user in the order of sending.
SELECT user_id::VARCHAR AS message_key,
       row_number() OVER (PARTITION BY user_id ORDER BY sent_at, send_id) AS key_seq,
       json_object('user_id', user_id, 'movie_id', movie_id, 'session_id', session_id,
                   'event_type', event_type, 'event_ts', event_ts,
                   'position_sec', position_sec)::VARCHAR AS payload
FROM sent_events
