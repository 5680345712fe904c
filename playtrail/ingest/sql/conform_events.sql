-- Every delivered row, typed, and whether all its cells are sound.
SELECT * EXCLUDE (source_file),
       row_id NOT IN (SELECT row_id FROM ({{check_required_and_types}})) AS is_valid
FROM ({{typed_event_rows}})
