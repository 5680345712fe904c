-- Movies ranked by sessions within each date.
SELECT *, rank() OVER (PARTITION BY trend_date ORDER BY session_count DESC)::INTEGER AS rank
FROM (SELECT start_ts::DATE AS trend_date, movie_id, count(*) AS session_count
      FROM ({{sessionize}}) GROUP BY ALL)
