SELECT row_id, user_id, movie_id, rating,
       CASE WHEN row_number() OVER (ORDER BY md5('split:42:' || row_id), row_id)
                 <= (count(*) OVER () + 4) // 5
            THEN 'test' ELSE 'train' END AS split
FROM ratings
