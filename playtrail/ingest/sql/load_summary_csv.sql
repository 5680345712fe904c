-- The verdict on every delivery of the two summary files.
WITH keys AS (
    SELECT 'movie_segment_heatmap' AS table_name, delivered_on, count(*) AS copies,
           count(*) FILTER (fits) AS fitting
    FROM ({{typed_heatmap_lines}}) GROUP BY delivered_on, movie_id, segment_index
    UNION ALL
    SELECT 'user_movie_engagement_summary', delivered_on, count(*), count(*) FILTER (fits)
    FROM ({{typed_engagement_lines}}) GROUP BY delivered_on, user_id, movie_id
)
SELECT delivered_on AS delivery, sum(copies)::BIGINT AS row_count,
       sum(copies - fitting)::BIGINT AS unfit_rows, count(*) FILTER (fitting > 1) AS repeated_keys,
       unfit_rows + repeated_keys = 0 AS is_valid, table_name
FROM keys GROUP BY table_name, delivered_on
