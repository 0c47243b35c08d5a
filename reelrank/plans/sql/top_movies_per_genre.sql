-- uses: movie_genres
WITH scored AS (
    SELECT movie_id, count(*) AS n_ratings,
           (sum(rating) + 10 * (SELECT avg(rating) FROM ratings)) / (count(*) + 10) AS score
    FROM ratings
    GROUP BY movie_id)
SELECT genre_id,
       row_number() OVER (PARTITION BY genre_id
                          ORDER BY round(score, 9) DESC, movie_id)::INT AS rank,
       movie_id, title, n_ratings, score
FROM scored JOIN movie_genres USING (movie_id) JOIN clean_catalog USING (movie_id)
QUALIFY rank <= 10
