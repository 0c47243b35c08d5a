-- The movie that each title request means, whether it was typed exactly or nearly.
-- uses: resolve_titles, suggest_titles
SELECT request_id, 'exact' AS outcome, movie_id AS seed_id, title AS seed_title, 0 AS distance
FROM resolve_titles WHERE n_matches > 0
UNION ALL
SELECT request_id, if(rank = 1, 'corrected', 'unknown'), movie_id, title, distance
FROM suggest_titles WHERE rank <= 1
