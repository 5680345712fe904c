-- The rows that a first load refuses, with their status once damson is mapped too.
WITH fields AS (
    SELECT receipt_id, CASE WHEN json_valid(payload) THEN payload::JSON END AS body,
           try_cast(regexp_extract(body ->> '$.who', '^u(\d+)$', 1) AS BIGINT) AS user_id,
           [try_cast(regexp_extract(json_extract(body, path)::VARCHAR, '^-?\d+$') AS BIGINT)
            FOR path IN ['$.what[0]', '$.tick']] AS ints
    FROM platform_events WHERE platform = 'damson'
), usable AS (
    SELECT receipt_id, user_id, ints[1] AS movie_id,
           CASE json_type(body, '$.what[1]')
               WHEN 'VARCHAR' THEN lower(body ->> '$.what[1]') END AS event_type,
           make_timestamp(ints[2] * 1000) AS event_time
    FROM fields
    WHERE user_id IS NOT NULL AND ints[1] IS NOT NULL
      AND ints[2] >= 0 AND ints[2] < 253402300800000
), refused AS (
    SELECT receipt_id, platform, status FROM ({{normalize_platforms}}) WHERE status <> 'ok'
)
SELECT receipt_id, platform,
       CASE WHEN user_id IS NOT NULL THEN 'ok'
            WHEN platform = 'damson' THEN 'bad_payload' ELSE status END AS status,
       user_id, movie_id, event_type, event_time
FROM refused LEFT JOIN usable USING (receipt_id)
