SELECT * FROM user_info
UNION ALL
SELECT DISTINCT user_id, NULL, NULL, NULL, NULL, NULL, NULL FROM user_visit_action
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM user_info)
