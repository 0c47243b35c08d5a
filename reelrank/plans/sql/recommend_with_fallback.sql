-- uses: movie_counts, liked_movies, genre_scores
WITH scored AS (
    SELECT request_id, user_id, movie_id,
           CASE WHEN u.bias IS NOT NULL THEN 'model'
                WHEN seed_id IS NOT NULL THEN 'content'
                ELSE 'popular' END AS source,
           least(5, greatest(1, 3.5 + coalesce(u.bias, 0) + coalesce(m.bias, 0)
                                + coalesce(list_dot_product(u.features, m.features), 0))) AS est,
           CASE source WHEN 'model' THEN est WHEN 'content' THEN g.score ELSE n_ratings END AS score
    FROM (FROM user_requests, movie_counts)
    SEMI JOIN clean_catalog USING (movie_id)
    ANTI JOIN ratings USING (user_id, movie_id)
    LEFT JOIN user_factors u USING (user_id)
    LEFT JOIN movie_factors m USING (movie_id)
    LEFT JOIN (SELECT user_id, movie_id AS seed_id FROM liked_movies WHERE role = 'seed')
         USING (user_id)
    LEFT JOIN genre_scores g USING (seed_id, movie_id))
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY round(score, 9) DESC, movie_id)::INT
           AS rank,
       user_id, source, movie_id, score
FROM scored
QUALIFY rank <= 10
