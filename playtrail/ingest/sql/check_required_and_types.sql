-- The delivered cells that are missing though required, or that don't fit their type.
WITH raw AS (
    FROM event_csv_rows
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, source_file))))
), typed AS (
    FROM (SELECT row_id, COLUMNS(* EXCLUDE (row_id, source_file)) IS NOT NULL
          FROM ({{typed_event_rows}}))
    UNPIVOT (has_value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
)
SELECT row_id, column_name, CASE WHEN cell <> '' THEN 'bad_value' ELSE 'missing' END AS problem,
       nullif(cell, '') AS raw_value
FROM raw JOIN typed USING (row_id, column_name)
WHERE NOT has_value AND (cell <> '' OR column_name IN
    ('event_id', 'user_id', 'movie_id', 'session_id', 'event_type', 'event_timestamp'))
