-- uses: clean_catalog
WITH latest AS (
    SELECT try_cast(id AS BIGINT) AS movie_id, *
    FROM movie_updates
    WHERE regexp_full_match(id, '[0-9]+') AND movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY changed_at DESC, update_id DESC) = 1)
SELECT movie_id,
       if(update_id IS NULL, c.title, u.title) AS title,
       if(update_id IS NULL, c.genres, u.genres) AS genres,
       CASE WHEN update_id IS NULL THEN 'kept'
            WHEN row_id IS NULL THEN 'inserted'
            ELSE 'updated' END AS origin,
       row_id, update_id
FROM clean_catalog c FULL JOIN latest u USING (movie_id)
WHERE is_deleted IS NOT TRUE
