-- uses: updated_term_counts, genre_tfidf
WITH weights AS (
    SELECT movie_id AS new_id, term,
           tf * idf / sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY movie_id)) AS new_weight
    FROM updated_term_counts JOIN genre_idf USING (term)
    WHERE origin = 'inserted'),
scored AS (
    SELECT new_id, movie_id, row_id, sum(new_weight * weight) AS score
    FROM weights JOIN genre_tfidf USING (term) JOIN clean_catalog USING (movie_id)
    GROUP BY ALL)
SELECT new_id,
       row_number() OVER (PARTITION BY new_id ORDER BY round(score, 9) DESC, row_id)::INT AS rank,
       movie_id, score
FROM scored
QUALIFY rank <= 10
