-- uses: valid_events, clean_catalog
SELECT event_id, user_id, movie_id, rating, rated_epoch, row_id IS NOT NULL AS in_catalog,
       title, genres
FROM valid_events LEFT JOIN clean_catalog USING (movie_id)
