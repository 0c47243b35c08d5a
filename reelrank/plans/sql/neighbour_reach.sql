-- uses: resolve_titles, similar_movies
WITH RECURSIVE reached(movie_id, hops) USING KEY (movie_id) AS (
    SELECT DISTINCT movie_id, 0 FROM resolve_titles WHERE movie_id IS NOT NULL
    UNION ALL
    SELECT DISTINCT s.movie_id, hops + 1
    FROM reached r JOIN similar_movies s ON seed_id = r.movie_id
    WHERE s.movie_id NOT IN (SELECT movie_id FROM recurring.reached))
SELECT movie_id, hops, hops IS NOT NULL AS reachable
FROM clean_catalog LEFT JOIN reached USING (movie_id)
