-- uses: co_liked_movies, requesting_users
WITH summed AS (
    SELECT user_id, c.movie_id, count(*) AS n_likes, sum(score) AS score
    FROM requesting_users JOIN likes l USING (user_id)
    JOIN co_liked_movies c ON seed_id = l.movie_id
    GROUP BY ALL)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id
                          ORDER BY round(score, 9) DESC, movie_id)::INT AS rank,
       movie_id, n_likes, score
FROM summed ANTI JOIN ratings USING (user_id, movie_id)
QUALIFY rank <= 10
