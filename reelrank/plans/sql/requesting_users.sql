-- The distinct signed-in users who asked for recommendations.
SELECT DISTINCT user_id FROM user_requests WHERE user_id IS NOT NULL
