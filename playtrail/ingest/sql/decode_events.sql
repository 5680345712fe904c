-- Every message, of either version, in the unified layout.
WITH fields AS (
    SELECT receipt_id, CASE WHEN json_valid(payload) THEN payload::JSON END AS body,
           [try_cast(regexp_extract(field::VARCHAR, '^-?\d+$') AS BIGINT) FOR field IN
            json_extract(body, ['$.event_id', '$.user_id', '$.movie_id', '$.event_ts',
                '$.segment_index', '$.duration_sec', '$.session_seq', '$.total_sessions'])] AS ints,
           body ->> '$.event_timestamp' AS stamp
    FROM topic_messages
), timed AS (
    SELECT *, CASE WHEN stamp IS NULL THEN ints[4]::DECIMAL(30, 0) * 1000000
                   WHEN json_type(body, '$.event_timestamp') = 'VARCHAR'
                   THEN epoch_us(try_cast(stamp AS TIMESTAMPTZ))
                   ELSE try_cast(stamp AS DECIMAL(24, 6)) * 1000000 END AS micros
    FROM fields
)
SELECT receipt_id, CASE WHEN stamp IS NULL THEN 1 ELSE 2 END AS schema_version,
       ints[1] AS event_id, ints[2] AS user_id, ints[3] AS movie_id,
       body ->> '$.movie_title' AS movie_title, body ->> '$.genre' AS genre,
       body ->> '$.session_id' AS session_id, body ->> '$.event_type' AS event_type,
       CASE WHEN micros BETWEEN 0 AND 253402300799999999
            THEN make_timestamp(micros::BIGINT) END AS event_time,
       try_cast(json_extract(body, '$.position_sec')::VARCHAR AS DECIMAL(10, 1)) AS position_sec,
       try_cast(ints[5] AS INTEGER) AS segment_index, try_cast(ints[6] AS INTEGER) AS duration_sec,
       try_cast(ints[7] AS INTEGER) AS session_seq, try_cast(ints[8] AS INTEGER) AS total_sessions,
       body ->> '$.device' AS device, body ->> '$.tag_value' AS tag_value,
       try_cast(json_extract(body, '$.value')::VARCHAR AS DECIMAL(4, 2)) AS value
FROM timed
