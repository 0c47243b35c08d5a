-- uses: showable_candidates
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY n_ratings DESC, movie_id)::INT AS rank,
       movie_id, n_ratings
FROM showable_candidates
QUALIFY rank <= 10
