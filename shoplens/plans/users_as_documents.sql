SELECT user_id AS id, name, city AS address FROM user_info
