-- Events per movie and segment, with the peaks flagged.
SELECT movie_id, max(movie_title) AS movie_title, max(genre) AS genre, segment_index,
       count(*) AS watch_count,
       2 * count(*) * count(*) OVER movie >= 3 * sum(count(*)) OVER movie AS is_peak_segment
FROM viewing_events WHERE segment_index IS NOT NULL
GROUP BY movie_id, segment_index
WINDOW movie AS (PARTITION BY movie_id)
