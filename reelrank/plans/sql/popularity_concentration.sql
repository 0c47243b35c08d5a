WITH placed AS (
    SELECT count(*) AS n, sum(rating) AS stars,
           ceil(100 * row_number() OVER (ORDER BY count(*) DESC, movie_id)
                / count(*) OVER ()) AS band
    FROM ratings
    GROUP BY movie_id)
SELECT band::INT AS band, count(*) AS n_movies, sum(n)::BIGINT AS n_ratings,
       sum(stars) / sum(n) AS mean_rating, sum(n) / sum(sum(n)) OVER () AS share,
       sum(sum(n)) OVER (ORDER BY band) / sum(sum(n)) OVER () AS cumulative_share
FROM placed
GROUP BY band
