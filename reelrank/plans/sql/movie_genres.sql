-- Swapping the quotes gives JSON as long as no genre name holds a quote itself.
-- uses: clean_catalog
WITH entries AS (
    SELECT movie_id, unnest(parsed) AS entry, generate_subscripts(parsed, 1) AS place
    FROM (SELECT movie_id, try_cast(replace(genres, chr(39), '"') AS JSON) -> '$[*]' AS parsed
          FROM clean_catalog))
SELECT movie_id, try_cast(entry ->> 'id' AS BIGINT) AS genre_id,
       first(entry ->> 'name' ORDER BY place) AS genre_name, min(place)::INT AS list_no
FROM entries
WHERE json_type(entry, 'id') IN ('BIGINT', 'UBIGINT') AND genre_id IS NOT NULL
GROUP BY ALL
