-- uses: predict_ratings, train_test_split
WITH tested AS (
    SELECT user_id, rating,
           row_number() OVER (PARTITION BY user_id ORDER BY round(est, 9) DESC, row_id) <= 10
           AND round(est, 9) >= 4 AS recommended
    FROM predict_ratings
    WHERE row_id IN (SELECT row_id FROM train_test_split WHERE split = 'test')),
per_user AS (
    SELECT avg((rating >= 4)::INT) FILTER (recommended) AS share FROM tested GROUP BY user_id)
SELECT (SELECT count(*) FROM tested) AS n_test, count(*) AS n_users,
       count(*) - count(share) AS n_users_without_recs, avg(coalesce(share, 1)) AS precision_at_10
FROM per_user
