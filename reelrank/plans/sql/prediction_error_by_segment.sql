-- uses: predict_ratings, movie_counts
SELECT known_user, known_movie, popularity_band, count(*) AS n_ratings,
       sqrt(avg((est - rating) ** 2)) AS rmse, avg(abs(est - rating)) AS mae,
       avg(est) AS mean_est, avg(rating) AS mean_rating
FROM predict_ratings JOIN movie_counts USING (movie_id)
GROUP BY ALL
