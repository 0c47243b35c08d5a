SELECT user_id, row_number() OVER (ORDER BY count(*) DESC, user_id)::INT AS rank,
       count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies
FROM ratings
GROUP BY user_id
QUALIFY rank <= 500
