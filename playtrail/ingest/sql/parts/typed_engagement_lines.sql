-- The delivered engagement records, typed, and whether each fits the table.
SELECT delivered_on, integers[1] AS user_id, integers[2] AS movie_id, cells[3] AS movie_title,
       cells[4] AS genre, try_cast(integers[5] AS INTEGER) AS total_sessions,
       try_cast(cells[6] AS DECIMAL(5, 4)) AS avg_completion,
       try_cast(cells[7] AS DECIMAL(5, 4)) AS last_completion,
       try_cast(cells[8] AS DECIMAL(2, 1)) AS user_rating,
       flags[9] AS completed_fully, flags[10] AS is_rewatch,
       len(cells) = 10 AND user_id IS NOT NULL AND movie_id IS NOT NULL
           AND [cell IS NULL FOR cell IN cells[5:10]]
               = [total_sessions IS NULL, avg_completion IS NULL, last_completion IS NULL,
                  user_rating IS NULL, completed_fully IS NULL, is_rewatch IS NULL] AS fits
FROM ({{summary_cells}})
WHERE source_file = 'user_movie_engagement_summary.csv'
