SELECT CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT action_id) AS BIGINT) AS distinct_actions,
  CAST(count(DISTINCT session_id) AS BIGINT) AS sessions, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
  CAST(count(DISTINCT date) AS BIGINT) AS days
FROM user_visit_action
