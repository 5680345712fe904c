-- The delivered heatmap with its peaks flagged anew.
SELECT * REPLACE (
    2 * watch_count * count(*) OVER (PARTITION BY movie_id)
        >= 3 * sum(watch_count) OVER (PARTITION BY movie_id) AS is_peak_segment)
FROM ({{delivered_heatmap}})
