-- Every sent and every received six-column event that has an event_ts.
SELECT user_id, movie_id, session_id, event_type, event_ts, position_sec, event_time, sent_at,
       received_at
FROM (FROM ({{timed_sent_events}})
      UNION ALL BY NAME FROM ({{decode_messages}}) JOIN topic_messages USING (receipt_id))
WHERE event_ts IS NOT NULL
