-- uses: valid_events
SELECT request_id, event_id, user_id, movie_id, rating,
       (epoch_us(received_at) - epoch_us(requested_at)) // 1000000 AS delay_seconds,
       rating >= 4 AS liked
FROM user_requests JOIN valid_events USING (user_id)
WHERE received_at >= requested_at AND received_at < requested_at + INTERVAL 1 HOUR
