-- uses: genre_idf
SELECT movie_id, term, tf * idf / sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY movie_id)) AS weight
FROM genre_term_counts JOIN genre_idf USING (term)
