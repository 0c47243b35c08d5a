-- The plot similarity of every ordered pair of different catalog movies that share a term.
-- uses: clean_catalog
WITH counts AS (
    SELECT movie_id, row_id, term, count(*) AS tf
    FROM (SELECT movie_id, row_id,
                 unnest(regexp_extract_all(lower(overview), '[\p{L}\p{N}_]{2,}')) AS term
          FROM clean_catalog JOIN movies USING (row_id))
    WHERE term NOT IN (FROM stop_words)
    GROUP BY ALL),
unscaled AS (
    SELECT *, tf * (1 + ln((1 + (SELECT count(*) FROM clean_catalog))
                           / (1 + count(*) OVER (PARTITION BY term)))) AS x
    FROM counts),
weights AS (SELECT *, x / sqrt(sum(x * x) OVER (PARTITION BY movie_id)) AS weight FROM unscaled)
SELECT a.movie_id AS seed_id, b.movie_id, b.row_id, sum(a.weight * b.weight) AS score
FROM weights a JOIN weights b ON a.term = b.term AND a.movie_id <> b.movie_id
GROUP BY ALL
