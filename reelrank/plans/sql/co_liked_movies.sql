-- uses: likes
WITH fans AS (SELECT *, count(*) OVER (PARTITION BY movie_id) AS n_fans FROM likes),
scored AS (
    SELECT a.movie_id AS seed_id, b.movie_id, count(*) AS n_common,
           count(*) / sqrt(max(a.n_fans * b.n_fans)) AS score
    FROM fans a JOIN fans b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY ALL)
SELECT seed_id,
       row_number() OVER (PARTITION BY seed_id
                          ORDER BY round(score, 9) DESC, movie_id)::INT AS rank,
       movie_id, n_common, score
FROM scored
QUALIFY rank <= 10
