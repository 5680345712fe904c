-- The delivered heatmap plus the event log, with fresh flags for the movies in the log.
WITH merged AS (
    SELECT movie_id, coalesce(fresh.movie_title, kept.movie_title) AS movie_title,
           coalesce(fresh.genre, kept.genre) AS genre, segment_index,
           coalesce(kept.watch_count, 0) + coalesce(fresh.watch_count, 0) AS watch_count,
           kept.is_peak_segment AS was_peak, fresh.watch_count IS NOT NULL AS is_fresh
    FROM ({{delivered_heatmap}}) kept
    FULL JOIN ({{segment_heatmap}}) fresh USING (movie_id, segment_index)
)
SELECT * EXCLUDE (was_peak, is_fresh),
       CASE WHEN bool_or(is_fresh) OVER movie
            THEN 2 * watch_count * count(*) OVER movie >= 3 * sum(watch_count) OVER movie
            ELSE was_peak END AS is_peak_segment
FROM merged WINDOW movie AS (PARTITION BY movie_id)
