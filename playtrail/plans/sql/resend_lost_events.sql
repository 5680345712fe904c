-- The last copies of each event that was received too seldom, as messages.
WITH lost AS (
    SELECT sent.* FROM sent_events sent JOIN ({{delivery_discrepancies}}) short
        ON (sent.user_id, sent.movie_id, sent.session_id, sent.event_type, sent.event_ts,
            sent.position_sec) IS NOT DISTINCT FROM
           (short.user_id, short.movie_id, short.session_id, short.event_type, short.event_ts,
            short.position_sec)
    QUALIFY row_number() OVER (PARTITION BY short ORDER BY sent_at, send_id) > received_copies
)
FROM (WITH sent_events AS (FROM lost) {{publish_keyed_events}})
