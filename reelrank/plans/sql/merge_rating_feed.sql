-- uses: valid_events
SELECT user_id, movie_id, rating, rated_epoch,
       CASE WHEN NOT from_feed THEN 'kept'
            WHEN bool_and(from_feed) OVER (PARTITION BY user_id, movie_id) THEN 'inserted'
            ELSE 'updated' END AS origin
FROM (SELECT *, false AS from_feed FROM ratings
      UNION ALL BY NAME
      SELECT *, true AS from_feed FROM valid_events)
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
                           ORDER BY rated_epoch DESC, from_feed DESC,
                                    event_id DESC, row_id DESC) = 1
