-- Every estimated rating with its place among the estimates of its user.
-- uses: predict_ratings
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(est, 9) DESC, row_id)::INT AS rank
FROM predict_ratings
