-- uses: seed_lists
SELECT l.user_id, l.movie_id,
       if(bool_or(s.movie_id = l.movie_id), 'id', 'title') AS matched_by,
       coalesce(min(rank) FILTER (s.movie_id = l.movie_id), min(rank)) AS rank
FROM liked_movies l
JOIN clean_catalog c ON role = 'relevant' AND c.movie_id = l.movie_id
JOIN seed_lists s ON s.user_id = l.user_id AND s.title IS NOT DISTINCT FROM c.title
GROUP BY l.user_id, l.movie_id
