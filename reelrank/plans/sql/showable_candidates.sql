-- Each user of the log with every rated catalog movie that they have not rated.
-- uses: movie_counts, clean_catalog
SELECT user_id, movie_id, n_ratings
FROM (FROM (SELECT DISTINCT user_id FROM ratings), movie_counts)
SEMI JOIN clean_catalog USING (movie_id)
ANTI JOIN ratings USING (user_id, movie_id)
