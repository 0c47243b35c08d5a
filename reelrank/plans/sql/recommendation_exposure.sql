-- uses: recommend_by_title, recommend_for_users
WITH slots AS (
    SELECT 'content' AS recommender, movie_id, rank FROM recommend_by_title
    UNION ALL
    SELECT 'collaborative', movie_id, rank FROM recommend_for_users),
totals AS (
    SELECT recommender, coalesce(popularity_band, 0) AS popularity_band,
           count(DISTINCT movie_id) AS n_movies, count(rank) AS n_slots,
           count(DISTINCT movie_id) FILTER (rank IS NOT NULL) AS n_recommended
    FROM (FROM clean_catalog, unnest(['content', 'collaborative']) names(recommender))
    LEFT JOIN movie_counts USING (movie_id)
    LEFT JOIN slots USING (recommender, movie_id)
    GROUP BY ALL)
SELECT *, n_recommended / n_movies AS coverage,
       n_slots / nullif(sum(n_slots) OVER (PARTITION BY recommender), 0) AS slot_share
FROM totals
