-- uses: showable_candidates
WITH scored AS (
    SELECT user_id, movie_id,
           least(5, greatest(1, 3.5 + coalesce(u.bias, 0) + coalesce(m.bias, 0)
                                + coalesce(list_dot_product(u.features, m.features), 0))) AS est
    FROM showable_candidates
    LEFT JOIN user_factors u USING (user_id)
    LEFT JOIN movie_factors m USING (movie_id))
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY round(est, 9) DESC, movie_id)::INT AS rank,
       movie_id, est
FROM scored
QUALIFY rank <= 10
