-- uses: valid_events
SELECT movie_id, count(row_id) AS n_logged, count(event_id) AS n_streamed, count(*) AS n_ratings,
       avg(rating) AS mean_rating
FROM (FROM ratings UNION ALL BY NAME FROM valid_events)
GROUP BY movie_id
