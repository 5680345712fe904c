-- The delivered heatmap records, typed, and whether each fits the table.
SELECT delivered_on, integers[1] AS movie_id, cells[2] AS movie_title, cells[3] AS genre,
       try_cast(integers[4] AS INTEGER) AS segment_index, integers[5] AS watch_count,
       flags[6] AS is_peak_segment,
       len(cells) = 6 AND movie_id IS NOT NULL AND segment_index IS NOT NULL
           AND watch_count IS NOT NULL AND is_peak_segment IS NOT NULL AS fits
FROM ({{summary_cells}})
WHERE source_file = 'movie_segment_heatmap.csv'
