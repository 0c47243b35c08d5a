-- uses: valid_events, clean_catalog
WITH latest AS (
    SELECT *, rating >= 4 AND row_id IS NOT NULL AS liked
    FROM valid_events LEFT JOIN clean_catalog USING (movie_id)
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY rated_epoch DESC, event_id DESC) = 1)
SELECT user_id, count(*) AS n_movies, count(*) FILTER (liked) AS n_liked,
       arg_max(movie_id, (rated_epoch, event_id)) FILTER (liked) AS seed_id,
       max(rated_epoch) FILTER (liked) AS seed_epoch
FROM latest
GROUP BY user_id
