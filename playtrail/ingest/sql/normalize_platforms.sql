-- Each platform event with its status and, if that is ok, its standard values.
WITH layouts (platform, number_paths, type_path, ticks) AS (VALUES
    ('alder', ['$.user_id', '$.movie_id', '$.event_ts', '$.position_sec'], '$.event_type', 1),
    ('birch', ['$.uid', '$.content', '$.ts_ms', '$.pos_ms'], '$.action', 1000),
    ('cedar', ['$.viewer.id', '$.media.id', '$.time', '$.media.at'], '$.kind', 1)
), fields AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS body,
           [try_cast(regexp_extract(json_extract(body, path)::VARCHAR, '^-?\d+$') AS BIGINT)
            FOR path IN number_paths] AS ints
    FROM platform_events JOIN layouts USING (platform)
), usable AS (
    SELECT receipt_id, ints[1] AS user_id, ints[2] AS movie_id,
           lower(body ->> type_path) AS event_type,
           make_timestamp(ints[3] * (1000000 // ticks)) AS event_time,
           floor(ints[4] / ticks)::BIGINT AS position_sec
    FROM fields
    WHERE ints[1] IS NOT NULL AND ints[2] IS NOT NULL
      AND ints[3] >= 0 AND ints[3] < 253402300800 * ticks
)
SELECT receipt_id, platform,
       CASE WHEN user_id IS NOT NULL THEN 'ok'
            WHEN platform IN (SELECT platform FROM layouts) THEN 'bad_payload'
            ELSE 'unknown_platform' END AS status,
       user_id, movie_id, event_type, event_time, position_sec
FROM platform_events LEFT JOIN usable USING (receipt_id)
