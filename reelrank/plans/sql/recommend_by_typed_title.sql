-- uses: corrected_titles, similar_movies
SELECT request_id, coalesce(rank, 0) AS rank, outcome, seed_id, seed_title, distance,
    s.movie_id, c.title, score
FROM corrected_titles
LEFT JOIN similar_movies s USING (seed_id)
LEFT JOIN clean_catalog c ON c.movie_id = s.movie_id
