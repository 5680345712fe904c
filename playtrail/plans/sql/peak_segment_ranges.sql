-- Runs of consecutive peak segments.
SELECT movie_id, min(segment_index) AS first_segment, max(segment_index) AS last_segment,
       sum(peaks.watch_count)::BIGINT AS watch_count,
       first(segment_index ORDER BY peaks.watch_count DESC, segment_index) AS top_segment
FROM (SELECT *, segment_index - rank() OVER (PARTITION BY movie_id ORDER BY segment_index) AS run
      FROM ({{segment_heatmap}}) WHERE is_peak_segment) peaks
GROUP BY movie_id, run
