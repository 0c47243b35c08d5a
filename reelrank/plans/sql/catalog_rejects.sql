-- uses: clean_catalog
SELECT m.row_id, m.id,
       CASE WHEN coalesce(m.id, '') = '' THEN 'missing_id'
            WHEN NOT regexp_full_match(m.id, '[0-9]+') THEN 'not_digits'
            WHEN v.movie_id IS NULL THEN 'too_large'
            ELSE 'repeated_id' END AS reason,
       c.row_id AS kept_row_id,
       CASE WHEN c.row_id IS NOT NULL
            THEN m.title IS DISTINCT FROM c.title OR m.genres IS DISTINCT FROM c.genres
       END AS conflicts
FROM movies m
LEFT JOIN valid_movies v ON v.row_id = m.row_id
LEFT JOIN clean_catalog c ON c.movie_id = v.movie_id
WHERE m.row_id IS DISTINCT FROM c.row_id
