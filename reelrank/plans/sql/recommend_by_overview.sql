-- uses: overview_scores, resolve_titles
SELECT seed_id,
       row_number() OVER (PARTITION BY seed_id ORDER BY round(score, 9) DESC, row_id)::INT AS rank,
       movie_id, score
FROM overview_scores
WHERE seed_id IN (SELECT movie_id FROM resolve_titles)
QUALIFY rank <= 10
