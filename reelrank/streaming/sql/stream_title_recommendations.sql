-- uses: resolve_titles, similar_movies
SELECT request_id, coalesce(rank, 0) AS rank, r.movie_id AS seed_id, s.movie_id, c.title, score
FROM resolve_titles r
LEFT JOIN similar_movies s ON s.seed_id = r.movie_id
LEFT JOIN clean_catalog c ON c.movie_id = s.movie_id
