-- uses: updated_term_counts, similar_movies
WITH unscaled AS (
    SELECT movie_id, term, tf * (1 + ln((1 + (SELECT count(*) FROM merge_catalog_updates))
                                        / (1 + count(*) OVER (PARTITION BY term)))) AS x
    FROM updated_term_counts),
weights AS (SELECT *, x / sqrt(sum(x * x) OVER (PARTITION BY movie_id)) AS weight FROM unscaled),
shared AS (
    SELECT a.movie_id AS seed_id, b.movie_id, sum(a.weight * b.weight) AS dot
    FROM weights a JOIN weights b USING (term)
    GROUP BY ALL),
refitted AS (
    SELECT seed_id, movie_id, coalesce(dot, 0) AS score,
           row_number() OVER (PARTITION BY seed_id
                              ORDER BY round(score, 9) DESC, row_id NULLS LAST,
                                       movie_id) - 1 AS rank
    FROM (SELECT s.movie_id AS seed_id, c.movie_id, c.row_id
          FROM merge_catalog_updates s, merge_catalog_updates c)
    LEFT JOIN shared USING (seed_id, movie_id)
    QUALIFY rank BETWEEN 1 AND 10)
SELECT seed_id, rank::INT AS rank,
       CASE WHEN o.movie_id IS NULL THEN 'insert'
            WHEN n.movie_id IS NULL THEN 'delete'
            ELSE 'update' END AS action,
       o.movie_id AS old_movie_id, n.movie_id AS new_movie_id, n.score AS new_score
FROM similar_movies o FULL JOIN refitted n USING (seed_id, rank)
WHERE o.movie_id IS DISTINCT FROM n.movie_id
