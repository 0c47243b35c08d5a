SELECT row_id, user_id, movie_id, rating, rated_epoch
FROM ratings
QUALIFY row_number() OVER (ORDER BY md5('sample:42:' || row_id), row_id)
        <= least(1000000, count(*) OVER () // 2)
