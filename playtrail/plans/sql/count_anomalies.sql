-- Each date's sessions against the mean of the seven dates before.
WITH starts AS (SELECT start_ts::DATE AS day FROM ({{sessionize}})),
calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS trend_date
    FROM starts
), counted AS (
    SELECT trend_date, count(day) AS session_count,
           sum(count(day)) OVER recent AS past, count(*) OVER recent AS dates
    FROM calendar LEFT JOIN starts ON day = trend_date GROUP BY trend_date
    WINDOW recent AS (ORDER BY trend_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT trend_date, session_count, CASE WHEN dates >= 3 THEN past / dates END AS baseline,
       dates >= 3 AND 2 * abs(session_count * dates - past) > past AS is_anomaly
FROM counted
