-- uses: valid_movies
SELECT movie_id, row_id, title, genres
FROM valid_movies
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY row_id) = 1
