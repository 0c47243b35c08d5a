-- uses: likes, similar_movies_without_self
WITH candidates AS (
    SELECT user_id, s.movie_id, seed_id AS because_of, score
    FROM likes l JOIN similar_movies_without_self s ON seed_id = l.movie_id
    QUALIFY row_number() OVER (PARTITION BY user_id, s.movie_id
                               ORDER BY round(score, 9) DESC, seed_id) = 1),
scored AS (
    SELECT user_id, movie_id, because_of, score,
           least(5, greatest(1, 3.5 + coalesce(u.bias, 0) + coalesce(m.bias, 0)
                                + coalesce(list_dot_product(u.features, m.features), 0))) AS est
    FROM candidates
    ANTI JOIN ratings USING (user_id, movie_id)
    LEFT JOIN user_factors u USING (user_id)
    LEFT JOIN movie_factors m USING (movie_id))
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY round(est, 9) DESC, movie_id)::INT AS rank,
       movie_id, est, because_of, score
FROM scored
QUALIFY rank <= 10
