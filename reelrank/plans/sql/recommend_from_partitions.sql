-- uses: recommend_for_users
SELECT * FROM recommend_for_users
