-- uses: genre_scores
SELECT seed_id,
       row_number() OVER (PARTITION BY seed_id ORDER BY round(score, 9) DESC, row_id)::INT AS rank,
       movie_id, score
FROM genre_scores
WHERE movie_id <> seed_id
QUALIFY rank <= 10
