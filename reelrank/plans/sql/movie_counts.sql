-- Each rated id with its number of ratings and the largest power of ten not above that number.
SELECT movie_id, count(*) AS n_ratings,
       (10 ** (length(count(*)::VARCHAR) - 1))::BIGINT AS popularity_band
FROM ratings
GROUP BY movie_id
