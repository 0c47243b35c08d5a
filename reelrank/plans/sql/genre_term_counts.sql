-- uses: clean_catalog
SELECT movie_id, term, count(*) AS tf
FROM (SELECT movie_id, unnest(regexp_extract_all(lower(genres), '[\p{L}\p{N}_]{2,}')) AS term
      FROM clean_catalog)
WHERE term NOT IN (FROM stop_words)
GROUP BY ALL
