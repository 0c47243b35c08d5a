-- uses: valid_events
SELECT day_epoch, rating, count(*) AS n_events,
       count(*) / sum(count(*)) OVER (PARTITION BY day_epoch) AS share
FROM (SELECT floor(rated_epoch / 86400)::BIGINT * 86400 AS day_epoch, rating FROM valid_events)
GROUP BY day_epoch, rating
