-- uses: valid_movies
SELECT r.row_id, v.row_id AS catalog_row_id, user_id, movie_id, rating, rated_epoch, title, genres
FROM ratings r LEFT JOIN valid_movies v USING (movie_id)
