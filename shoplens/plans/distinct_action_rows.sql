SELECT DISTINCT * FROM user_visit_action
