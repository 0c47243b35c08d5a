-- uses: genre_term_counts
SELECT term, count(*) AS df, ln((1 + (SELECT count(*) FROM clean_catalog)) / (1 + df)) + 1 AS idf
FROM genre_term_counts
GROUP BY term
