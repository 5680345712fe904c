-- The peak segments of the delivered heatmap.
SELECT * EXCLUDE (is_peak_segment) FROM ({{delivered_heatmap}}) WHERE is_peak_segment
