-- The distinct pairs of a user and a movie that the user gave four stars or more.
SELECT DISTINCT user_id, movie_id FROM ratings WHERE rating >= 4
