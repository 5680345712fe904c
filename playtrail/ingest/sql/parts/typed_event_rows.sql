-- The delivered rows with typed cells; null where a cell is empty or doesn't fit.
WITH spelled AS (
    SELECT row_id, source_file,
           nullif(COLUMNS('movie_title|genre|session_id|event_type|device|tag_value'), ''),
           regexp_extract(
               COLUMNS('(event|user|movie)_id|segment_index|duration_sec|_seq|total_sessions'),
               '^ *([+-]?\d+) *$', 1),
           regexp_extract(
               COLUMNS('^(position_sec|value)$'),
               '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1)
    FROM event_csv_rows
)
SELECT row_id, source_file, try_cast(event_id AS BIGINT) AS event_id,
       try_cast(user_id AS BIGINT) AS user_id, try_cast(movie_id AS BIGINT) AS movie_id,
       movie_title, genre, session_id, event_type, event_time AS event_timestamp,
       try_cast(position_sec AS DECIMAL(10, 1)) AS position_sec,
       try_cast(segment_index AS INTEGER) AS segment_index,
       try_cast(duration_sec AS INTEGER) AS duration_sec,
       try_cast(session_seq AS INTEGER) AS session_seq,
       try_cast(total_sessions AS INTEGER) AS total_sessions,
       device, tag_value, try_cast(value AS DECIMAL(4, 2)) AS value
FROM spelled JOIN ({{normalize_event_time}}) USING (row_id)
