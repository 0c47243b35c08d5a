-- uses: clean_catalog
SELECT request_id, r.title, arg_min(movie_id, row_id) AS movie_id, count(movie_id) AS n_matches
FROM title_requests r LEFT JOIN clean_catalog c ON r.title IS NOT DISTINCT FROM c.title
GROUP BY ALL
