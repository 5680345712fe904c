-- Each movie's five cleaned tags with the most users.
WITH cleaned AS (
    SELECT movie_id, user_id, lower(trim(regexp_replace(tag, '[ \t\r\n]+', ' ', 'g'), ' ')) AS tag
    FROM user_tags WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
), counted AS (
    SELECT movie_id, tag, count(DISTINCT user_id) AS user_count
    FROM cleaned WHERE tag <> '' GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY user_count DESC, tag)::INT AS tag_rank
FROM counted QUALIFY tag_rank <= 5
