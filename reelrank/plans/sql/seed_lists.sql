-- What the title of each user's seed is answered with.
-- uses: liked_movies, similar_movies
WITH resolved AS (
    SELECT user_id, l.movie_id AS seed_id,
           arg_min(namesake.movie_id, namesake.row_id) AS resolved_id
    FROM liked_movies l
    JOIN clean_catalog c ON role = 'seed' AND c.movie_id = l.movie_id
    JOIN clean_catalog namesake ON namesake.title IS NOT DISTINCT FROM c.title
    GROUP BY ALL)
SELECT r.*, rank, movie_id, title
FROM resolved r JOIN similar_movies s ON s.seed_id = resolved_id JOIN clean_catalog USING (movie_id)
