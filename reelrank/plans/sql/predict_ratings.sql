SELECT row_id, user_id, movie_id, rating,
       least(5, greatest(1, 3.5 + coalesce(u.bias, 0) + coalesce(m.bias, 0)
                            + coalesce(list_dot_product(u.features, m.features), 0))) AS est,
       u.bias IS NOT NULL AS known_user, m.bias IS NOT NULL AS known_movie
FROM ratings LEFT JOIN user_factors u USING (user_id) LEFT JOIN movie_factors m USING (movie_id)
