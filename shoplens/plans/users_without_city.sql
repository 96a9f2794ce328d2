SELECT * FROM user_info WHERE city IS NULL
