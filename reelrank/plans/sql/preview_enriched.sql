-- uses: enrich_ratings
SELECT row_number() OVER (ORDER BY row_id, catalog_row_id)::INT AS row_no,
       user_id, movie_id, rating, rated_epoch, title, genres
FROM enrich_ratings
QUALIFY row_no <= 5
