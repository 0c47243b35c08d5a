WITH split_lines AS (
    SELECT line_id, file_name, string_split(line, ',') AS f
    FROM (SELECT *, regexp_replace(line_text, '\r\z', '') AS line FROM rating_lines)
    WHERE line NOT IN ('', 'userId,movieId,rating,timestamp')),
judged AS (
    SELECT *,
           CASE WHEN len(f) <> 4 THEN 'field_count'
                WHEN NOT regexp_full_match(array_to_string(f, ','), '\d+,\d+,\d+(\.\d+)?,\d+')
                     OR try_cast(f[1] AS BIGINT) IS NULL OR try_cast(f[2] AS BIGINT) IS NULL
                     OR try_cast(f[4] AS BIGINT) IS NULL THEN 'bad_number'
                WHEN try_cast(f[3] AS DOUBLE) BETWEEN 0.5 AND 5 THEN 'ok'
                ELSE 'off_scale' END AS outcome
    FROM split_lines)
SELECT line_id, file_name, ok[1]::BIGINT AS user_id, ok[2]::BIGINT AS movie_id,
       ok[3]::DOUBLE AS rating, ok[4]::BIGINT AS rated_epoch, outcome
FROM (SELECT *, CASE WHEN outcome = 'ok' THEN f END AS ok FROM judged)
