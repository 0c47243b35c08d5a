-- uses: ranked_predictions
WITH per_user AS (
    SELECT k, threshold::DOUBLE AS threshold, user_id,
           count(*) FILTER (rating >= threshold) AS relevant,
           count(*) FILTER (rank <= k AND rating >= threshold) AS listed,
           count(*) FILTER (rank <= k AND round(est, 9) >= threshold) AS recommended,
           count(*) FILTER (rank <= k AND least(round(est, 9), rating) >= threshold) AS hits
    FROM ranked_predictions, unnest([5, 10, 20]) ks(k), unnest([3.5, 4.0, 4.5]) ts(threshold)
    GROUP BY ALL)
SELECT k, threshold, count(*) AS n_users,
       avg(coalesce(hits / nullif(recommended, 0), 1)) AS mean_precision,
       avg(listed / k) AS mean_precision_over_k, avg(hits / nullif(relevant, 0)) AS mean_recall
FROM per_user
GROUP BY k, threshold
