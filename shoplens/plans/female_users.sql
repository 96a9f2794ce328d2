SELECT * FROM user_info WHERE sex = 'female'
