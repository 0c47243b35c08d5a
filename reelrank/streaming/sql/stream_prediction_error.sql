-- uses: valid_events
WITH scored AS (
    SELECT epoch(received_at::DATE)::BIGINT AS day_epoch, rating,
           least(5, greatest(1, 3.5 + coalesce(u.bias, 0) + coalesce(m.bias, 0)
                                + coalesce(list_dot_product(u.features, m.features), 0))) AS est,
           u.bias AS user_bias, m.bias AS movie_bias
    FROM valid_events
    LEFT JOIN user_factors u USING (user_id)
    LEFT JOIN movie_factors m USING (movie_id))
SELECT day_epoch, count(*) AS n_events, count(*) - count(user_bias) AS n_unknown_user,
       count(*) - count(movie_bias) AS n_unknown_movie,
       sqrt(avg((est - rating) ** 2)) AS rmse, avg(abs(est - rating)) AS mae
FROM scored
GROUP BY day_epoch
