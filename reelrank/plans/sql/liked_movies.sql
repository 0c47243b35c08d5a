-- uses: clean_catalog
SELECT user_id, movie_id, min(row_id) AS first_row_id,
       if(min(row_id) = min(min(row_id)) OVER (PARTITION BY user_id), 'seed', 'relevant') AS role
FROM ratings SEMI JOIN clean_catalog USING (movie_id)
WHERE rating >= 4
GROUP BY user_id, movie_id
