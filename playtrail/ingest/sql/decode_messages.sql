-- Every message as a six-column event. As JSON text, only a true integer is digits alone.
WITH fields AS (
    SELECT receipt_id, CASE WHEN json_valid(payload) THEN payload::JSON END AS body,
           [try_cast(regexp_extract(field::VARCHAR, '^-?\d+$') AS BIGINT) FOR field IN
            json_extract(body, ['$.user_id', '$.movie_id', '$.event_ts', '$.position_sec'])] AS ints
    FROM topic_messages
)
SELECT receipt_id, ints[1] AS user_id, ints[2] AS movie_id, body ->> '$.session_id' AS session_id,
       body ->> '$.event_type' AS event_type, ints[3] AS event_ts,
       try_cast(ints[4] AS INTEGER) AS position_sec,
       CASE WHEN event_ts BETWEEN 0 AND 253402300799
            THEN make_timestamp(event_ts * 1000000) END AS event_time
FROM fields
