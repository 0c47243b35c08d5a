-- uses: resolve_titles, similar_movies
SELECT request_id, rank, seed_id, s.movie_id, c.title, coalesce(genres, '') AS genres, score
FROM resolve_titles r
JOIN similar_movies s ON seed_id = r.movie_id
JOIN clean_catalog c ON c.movie_id = s.movie_id
