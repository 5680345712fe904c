-- The latest wholly valid heatmap delivery.
SELECT * EXCLUDE (delivered_on, fits) FROM ({{typed_heatmap_lines}})
WHERE delivered_on = (SELECT max(delivery) FROM ({{load_summary_csv}})
                      WHERE is_valid AND table_name = 'movie_segment_heatmap')
