-- uses: predict_ratings
SELECT * FROM predict_ratings
