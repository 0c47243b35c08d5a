-- uses: popular_neighbours, active_users
WITH liked AS (
    SELECT user_id, movie_id, title,
           min(r.row_id) = min(min(r.row_id)) OVER (PARTITION BY user_id) AS is_seed
    FROM ratings r JOIN popular_catalog USING (movie_id) SEMI JOIN active_users USING (user_id)
    WHERE rating >= 4
    GROUP BY user_id, movie_id, title),
resolved AS (
    SELECT user_id, arg_min(c.movie_id, row_id) AS seed_id
    FROM liked l JOIN popular_catalog c ON is_seed AND l.title IS NOT DISTINCT FROM c.title
    GROUP BY ALL),
tried AS (
    SELECT count(*) FILTER (l.movie_id = n.movie_id) / max(rank) AS by_id,
           count(DISTINCT l.movie_id) / max(rank) AS by_title
    FROM resolved r
    JOIN popular_neighbours n USING (seed_id)
    LEFT JOIN (FROM liked WHERE NOT is_seed) l
           ON l.user_id = r.user_id AND l.title IS NOT DISTINCT FROM n.title
    GROUP BY r.user_id)
SELECT count(*) AS n_users, coalesce(avg(by_id), 0) AS precision_by_id,
       coalesce(avg(by_title), 0) AS precision_by_title
FROM tried
