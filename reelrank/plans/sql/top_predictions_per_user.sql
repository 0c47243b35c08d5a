-- uses: ranked_predictions
SELECT user_id, rank, row_id, movie_id, rating, est FROM ranked_predictions WHERE rank <= 10
