-- The events whose sent and received copies differ.
SELECT user_id, movie_id, session_id, event_type, event_ts, position_sec,
       count(*) - count(received_at) AS sent_copies, count(received_at) AS received_copies,
       CASE WHEN received_copies < sent_copies THEN 'lost' WHEN sent_copies = 0 THEN 'unexpected'
            ELSE 'duplicated' END AS status
FROM ({{traffic}})
GROUP BY user_id, movie_id, session_id, event_type, event_ts, position_sec
HAVING sent_copies <> received_copies
