-- uses: popular_neighbours
WITH resolved AS (
    SELECT request_id, arg_min(movie_id, row_id) AS seed_id
    FROM title_requests r LEFT JOIN popular_catalog c ON r.title IS NOT DISTINCT FROM c.title
    GROUP BY ALL)
SELECT request_id, coalesce(rank, 0) AS rank, seed_id, movie_id, title, score
FROM resolved LEFT JOIN popular_neighbours USING (seed_id)
WHERE seed_id IS NULL OR movie_id IS NOT NULL
