-- The genre similarity of every ordered pair of catalog movies, zeros included.
-- uses: genre_tfidf
WITH shared AS (
    SELECT a.movie_id AS seed_id, b.movie_id, sum(a.weight * b.weight) AS score
    FROM genre_tfidf a JOIN genre_tfidf b USING (term)
    GROUP BY ALL)
SELECT seed_id, movie_id, row_id, coalesce(score, 0) AS score
FROM (SELECT s.movie_id AS seed_id, c.movie_id, c.row_id FROM clean_catalog s, clean_catalog c)
LEFT JOIN shared USING (seed_id, movie_id)
