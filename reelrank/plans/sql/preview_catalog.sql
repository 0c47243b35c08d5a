-- uses: clean_catalog
SELECT row_number() OVER (ORDER BY row_id)::INT AS row_no, movie_id, title, genres
FROM clean_catalog
QUALIFY row_no <= 5
