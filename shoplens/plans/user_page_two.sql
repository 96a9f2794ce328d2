SELECT user_id, username, name, (SELECT CAST(count(*) AS BIGINT) FROM user_info) AS total_users
FROM user_info ORDER BY user_id LIMIT 10 OFFSET 10
