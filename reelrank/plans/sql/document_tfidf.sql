WITH counts AS (
    SELECT doc_id, term, count(*) AS tf
    FROM (SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term
          FROM documents)
    WHERE term NOT IN (FROM stop_words)
    GROUP BY ALL),
unscaled AS (
    SELECT *, tf * (1 + ln((1 + (SELECT count(*) FROM documents))
                           / (1 + count(*) OVER (PARTITION BY term)))) AS x
    FROM counts)
SELECT doc_id, term, tf, x / sqrt(sum(x * x) OVER (PARTITION BY doc_id)) AS weight FROM unscaled
