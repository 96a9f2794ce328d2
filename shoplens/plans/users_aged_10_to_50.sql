SELECT * FROM user_info WHERE age BETWEEN 10 AND 50
