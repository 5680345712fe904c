-- Each movie with each of its distinct, non-empty genres.
SELECT DISTINCT *
FROM (SELECT movie_id, title, unnest(genre_list) AS genre FROM ({{prepare_movies}}))
WHERE genre <> ''
