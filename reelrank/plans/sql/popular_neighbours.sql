-- The genre neighbours of the popular movies, with weights fitted to those movies alone.
-- uses: popular_catalog, genre_term_counts
WITH unscaled AS (
    SELECT movie_id, term, tf * (1 + ln((1 + (SELECT count(*) FROM popular_catalog))
                                        / (1 + count(*) OVER (PARTITION BY term)))) AS x
    FROM genre_term_counts SEMI JOIN popular_catalog USING (movie_id)),
weights AS (SELECT *, x / sqrt(sum(x * x) OVER (PARTITION BY movie_id)) AS weight FROM unscaled),
shared AS (
    SELECT a.movie_id AS seed_id, b.movie_id, sum(a.weight * b.weight) AS dot
    FROM weights a JOIN weights b USING (term)
    GROUP BY ALL)
SELECT seed_id, movie_id, title, coalesce(dot, 0) AS score,
       row_number() OVER (PARTITION BY seed_id
                          ORDER BY round(score, 9) DESC, row_id)::INT - 1 AS rank
FROM (SELECT s.movie_id AS seed_id, c.* FROM popular_catalog s, popular_catalog c)
LEFT JOIN shared USING (seed_id, movie_id)
QUALIFY rank BETWEEN 1 AND 10
