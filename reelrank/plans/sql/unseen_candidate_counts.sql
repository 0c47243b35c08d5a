-- uses: unseen_candidates, clean_catalog
SELECT user_id, (SELECT count(*) FROM movie_counts) - count(movie_id) AS n_seen,
       count(movie_id) AS n_candidates, count(bias) AS n_in_model, count(row_id) AS n_in_catalog
FROM requesting_users
LEFT JOIN unseen_candidates USING (user_id)
LEFT JOIN movie_factors USING (movie_id)
LEFT JOIN clean_catalog USING (movie_id)
GROUP BY user_id
