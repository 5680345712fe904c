-- Each delivered time as an instant, and the form that it had.
WITH spelled AS (
    SELECT row_id, trim(event_timestamp, ' ') AS cell,
           CASE WHEN regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 'epoch'
                WHEN regexp_full_match(cell,
                    '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?)?')
                THEN 'iso' END AS form
    FROM event_csv_rows
), parsed AS (
    SELECT *, CASE form WHEN 'epoch' THEN try_cast(cell AS DECIMAL(24, 6)) * 1000000
                        WHEN 'iso' THEN epoch_us(try_cast(cell AS TIMESTAMPTZ)) END AS micros,
           micros BETWEEN -62135596800000000 AND 253402300799999999 AS in_range
    FROM spelled
)
SELECT row_id,
       CASE WHEN coalesce(cell, '') = '' THEN 'empty' WHEN in_range THEN form
            ELSE 'invalid' END AS time_format,
       CASE WHEN in_range THEN make_timestamp(micros::BIGINT) END AS event_time
FROM parsed
