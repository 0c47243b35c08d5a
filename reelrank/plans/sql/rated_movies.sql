-- uses: clean_catalog
SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       avg(rating) AS mean_rating,
       CASE WHEN c.row_id IS NULL THEN 'absent'
            WHEN title IS NULL THEN 'no_title'
            WHEN coalesce(genres, '') IN ('', '[]') THEN 'no_genres'
            ELSE 'complete' END AS metadata,
       bias IS NOT NULL AS in_model
FROM ratings LEFT JOIN clean_catalog c USING (movie_id) LEFT JOIN movie_factors USING (movie_id)
GROUP BY ALL
