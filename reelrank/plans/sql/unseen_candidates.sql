-- Each requesting user with every rated movie that they have not rated.
-- uses: requesting_users, movie_counts
SELECT user_id, movie_id
FROM (FROM requesting_users, movie_counts) ANTI JOIN ratings USING (user_id, movie_id)
