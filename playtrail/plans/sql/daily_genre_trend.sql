-- Sessions and their mean completion rate per date and genre.
SELECT start_ts::DATE AS trend_date, genre, count(*) AS session_count,
       (((sum(s.completion_rate) * 2000)::BIGINT + count(s.completion_rate))
        // (2 * count(s.completion_rate)) * 0.001)::DECIMAL(4, 3) AS completion_rate
FROM ({{session_completion_rate}}) s JOIN ({{movie_genres}}) USING (movie_id)
GROUP BY ALL
