-- uses: resolve_titles
WITH usable AS (
    FROM clean_catalog JOIN movie_factors USING (movie_id)
    WHERE list_dot_product(features, features) > 0),
scored AS (
    SELECT a.movie_id AS seed_id, b.movie_id, b.title,
           list_cosine_similarity(a.features, b.features) AS score
    FROM usable a JOIN usable b ON a.movie_id <> b.movie_id
    WHERE a.movie_id IN (SELECT movie_id FROM resolve_titles))
SELECT seed_id,
       row_number() OVER (PARTITION BY seed_id
                          ORDER BY round(score, 9) DESC, movie_id)::INT AS rank,
       movie_id, title, score
FROM scored
QUALIFY rank <= 10
