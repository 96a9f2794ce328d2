SELECT page_id, CAST(count(DISTINCT action_id) AS BIGINT) AS action_count FROM user_visit_action GROUP BY page_id
