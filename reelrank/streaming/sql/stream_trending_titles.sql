-- uses: valid_events, clean_catalog
WITH counts AS (
    SELECT epoch(received_at::DATE)::BIGINT - 86400 * back AS window_start_epoch, title,
           count(*) AS n_events
    FROM valid_events JOIN clean_catalog USING (movie_id), range(7) days(back)
    WHERE title IS NOT NULL
    GROUP BY ALL)
SELECT window_start_epoch,
       row_number() OVER (PARTITION BY window_start_epoch
                          ORDER BY n_events DESC, title)::INT AS rank,
       title, n_events
FROM counts
QUALIFY rank <= 10
