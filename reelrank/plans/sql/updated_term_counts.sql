-- The genre term counts of the catalog after its updates.
-- uses: merge_catalog_updates
SELECT movie_id, origin, term, count(*) AS tf
FROM (SELECT *, unnest(regexp_extract_all(lower(genres), '[\p{L}\p{N}_]{2,}')) AS term
      FROM merge_catalog_updates)
WHERE term NOT IN (FROM stop_words)
GROUP BY ALL
