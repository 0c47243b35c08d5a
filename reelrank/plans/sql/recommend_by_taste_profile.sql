-- uses: genre_tfidf, requesting_users, likes
WITH profiles AS (
    SELECT user_id, term,
           sum(weight) / sqrt(sum(sum(weight) ** 2) OVER (PARTITION BY user_id)) AS taste
    FROM requesting_users JOIN likes USING (user_id) JOIN genre_tfidf USING (movie_id)
    GROUP BY user_id, term),
shared AS (
    SELECT user_id, movie_id, sum(taste * weight) AS dot
    FROM profiles JOIN genre_tfidf USING (term)
    GROUP BY ALL),
scored AS (
    SELECT user_id, movie_id, row_id, coalesce(dot, 0) AS score
    FROM (FROM (SELECT DISTINCT user_id FROM profiles), clean_catalog)
    ANTI JOIN ratings USING (user_id, movie_id)
    LEFT JOIN shared USING (user_id, movie_id))
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, row_id)::INT AS rank,
       movie_id, score
FROM scored
QUALIFY rank <= 10
