SELECT user_id, movie_id, count(*) AS n_ratings,
       arg_max(rating, (rated_epoch, row_id)) AS last_rating, max(rated_epoch) AS last_epoch
FROM ratings SEMI JOIN user_requests USING (user_id)
GROUP BY ALL
