-- uses: corrected_titles
SELECT title AS as_typed, seed_id, seed_title, distance, count(*) AS n_requests
FROM corrected_titles JOIN title_requests USING (request_id)
WHERE outcome = 'corrected'
GROUP BY ALL
