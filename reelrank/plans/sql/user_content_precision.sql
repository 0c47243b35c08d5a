-- uses: recommendation_hits
SELECT user_id, seed_id, resolved_id, n_listed,
       (SELECT count(*) - 1 FROM liked_movies l WHERE l.user_id = s.user_id) AS n_relevant,
       coalesce(n_found, 0) AS n_hits, n_hits / n_listed AS precision_at_10
FROM (SELECT user_id, seed_id, resolved_id, count(*) AS n_listed FROM seed_lists GROUP BY ALL) s
LEFT JOIN (SELECT user_id, count(*) AS n_found
           FROM recommendation_hits
           WHERE matched_by = 'id'
           GROUP BY ALL) USING (user_id)
