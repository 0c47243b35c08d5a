-- uses: enrich_ratings
SELECT movie_id, row_number() OVER (ORDER BY count(*) DESC, movie_id)::INT AS rank,
       count(*) AS n_ratings
FROM enrich_ratings
GROUP BY movie_id
QUALIFY rank <= 15000
