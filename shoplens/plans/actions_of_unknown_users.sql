SELECT action_id, user_id FROM user_visit_action a WHERE NOT EXISTS (SELECT 1 FROM user_info u WHERE u.user_id = a.user_id)
