SELECT CAST(row_number() OVER (ORDER BY action_ts, action_id) AS INTEGER) AS position, action_id, session_id, action_ts, page_id
FROM (SELECT DISTINCT action_id, session_id, CASE WHEN regexp_full_match(action_time, '\d{4}-\d{2}-\d{2} \d{1,2}:\d{2}:\d{2}') THEN try_strptime(action_time, '%Y-%m-%d %-H:%M:%S') END AS action_ts, page_id FROM user_visit_action) WHERE action_ts IS NOT NULL
ORDER BY action_ts, action_id LIMIT 20
