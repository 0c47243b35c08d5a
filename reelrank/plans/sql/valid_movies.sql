-- The raw catalog rows with a valid id, repeats included.
SELECT try_cast(id AS BIGINT) AS movie_id, *
FROM movies
WHERE regexp_full_match(id, '[0-9]+') AND try_cast(id AS BIGINT) IS NOT NULL
