-- uses: clean_catalog, movie_popularity
SELECT movie_id, row_id, title, coalesce(genres, '') AS genres, n_ratings
FROM clean_catalog JOIN movie_popularity USING (movie_id)
