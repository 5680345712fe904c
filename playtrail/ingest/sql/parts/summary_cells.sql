-- The summary records split into cells; an unquoted empty cell is null.
SELECT delivered_on, source_file,
       [CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE nullif(cell, '') END
        FOR cell IN regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells,
       [try_cast(regexp_extract(cell, '^ *([+-]?\d+) *$', 1) AS BIGINT)
        FOR cell IN cells] AS integers,
       [CASE WHEN lower(trim(cell, ' ')) IN ('true', 't', '1') THEN true
             WHEN lower(trim(cell, ' ')) IN ('false', 'f', '0') THEN false END
        FOR cell IN cells] AS flags
FROM summary_csv_lines
