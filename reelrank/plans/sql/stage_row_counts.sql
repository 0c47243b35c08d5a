-- uses: clean_catalog, enrich_ratings
SELECT 'raw_movies' AS stage, count(*) AS n_rows FROM movies
UNION ALL SELECT 'valid_movies', count(*) FROM valid_movies
UNION ALL SELECT 'catalog', count(*) FROM clean_catalog
UNION ALL SELECT 'ratings', count(*) FROM ratings
UNION ALL SELECT 'enriched', count(*) FROM enrich_ratings
UNION ALL SELECT 'unmatched_ratings', count(*) FROM enrich_ratings WHERE catalog_row_id IS NULL
UNION ALL SELECT 'rated_catalog', count(*) FROM clean_catalog SEMI JOIN ratings USING (movie_id)
