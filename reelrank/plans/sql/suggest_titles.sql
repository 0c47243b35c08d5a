-- uses: clean_catalog, resolve_titles
WITH folds AS (
    SELECT title, nullif(trim(
        regexp_replace(lower(nfc_normalize(title)), '[\x09-\x0D\x{85}\p{Z}]+', ' ', 'g')
    ), '') AS folded
    FROM (SELECT title FROM clean_catalog UNION SELECT title FROM title_requests)
),
-- DuckDB measures edits in bytes, so each pair is spelled with ASCII stand-ins first.
distances AS (
    SELECT request_id, c.movie_id, c.title, c.row_id,
        list_distinct(string_split(typed.folded || known.folded, '')) AS alphabet,
        levenshtein(
            array_to_string([chr(alphabet.list_position(x)) FOR x IN split(typed.folded, '')], ''),
            array_to_string([chr(alphabet.list_position(x)) FOR x IN split(known.folded, '')], '')
        ) AS distance
    FROM resolve_titles r JOIN folds typed USING (title),
        clean_catalog c JOIN folds known USING (title)
    WHERE n_matches = 0 AND abs(length(typed.folded) - length(known.folded)) <= 2
),
lists AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY distance, row_id) AS rank
    FROM distances WHERE distance <= 2
    QUALIFY rank <= 10
)
SELECT request_id, coalesce(rank, 0)::INTEGER AS rank, l.movie_id, l.title,
    distance::INTEGER AS distance
FROM resolve_titles LEFT JOIN lists l USING (request_id)
WHERE n_matches = 0
