-- uses: movie_genres
SELECT coalesce(genre_id, -1) AS genre_id,
       year(make_timestamp(rated_epoch * 1000000))::INT AS rated_year,
       count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating,
       avg((rating >= 4)::INT) AS liked_share
FROM ratings LEFT JOIN movie_genres USING (movie_id)
GROUP BY ALL
