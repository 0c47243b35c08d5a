-- uses: ranked_predictions
SELECT user_id, count(*) FILTER (rating >= 4) AS n_rel,
       count(*) FILTER (rank <= 10 AND round(est, 9) >= 4) AS n_rec_k,
       count(*) FILTER (rank <= 10 AND round(est, 9) >= 4 AND rating >= 4) AS n_rel_and_rec_k,
       coalesce(n_rel_and_rec_k / nullif(n_rec_k, 0), 1) AS precision_at_10,
       n_rel_and_rec_k / nullif(n_rel, 0) AS recall_at_10
FROM ranked_predictions
GROUP BY user_id
