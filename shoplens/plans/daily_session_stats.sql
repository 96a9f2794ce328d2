WITH per_day AS (
  SELECT date, session_id,
    coalesce(CAST(epoch(max(ts)) - epoch(min(ts)) AS BIGINT), 0) AS visit_length,
    CAST(count(DISTINCT action_id) AS BIGINT) AS step_length
  FROM (SELECT *, CASE WHEN regexp_full_match(action_time, '\d{4}-\d{2}-\d{2} \d{1,2}:\d{2}:\d{2}') THEN try_strptime(action_time, '%Y-%m-%d %-H:%M:%S') END AS ts FROM user_visit_action)
  GROUP BY date, session_id
)
SELECT date, CAST(count(*) AS BIGINT) AS session_count,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE ((200 * count(*) FILTER (WHERE visit_length BETWEEN 1 AND 3) + count(*)) // (2 * count(*))) / 100.0 END AS visit_length_1s_3s_ratio,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE ((200 * count(*) FILTER (WHERE visit_length BETWEEN 4 AND 6) + count(*)) // (2 * count(*))) / 100.0 END AS visit_length_4s_6s_ratio,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE ((200 * count(*) FILTER (WHERE visit_length BETWEEN 7 AND 9) + count(*)) // (2 * count(*))) / 100.0 END AS visit_length_7s_9s_ratio,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE ((200 * count(*) FILTER (WHERE visit_length BETWEEN 10 AND 30) + count(*)) // (2 * count(*))) / 100.0 END AS visit_length_10s_30s_ratio,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE ((200 * count(*) FILTER (WHERE visit_length BETWEEN 31 AND 60) + count(*)) // (2 * count(*))) / 100.0 END AS visit_length_30s_60s_ratio,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE ((200 * count(*) FILTER (WHERE visit_length BETWEEN 61 AND 180) + count(*)) // (2 * count(*))) / 100.0 END AS visit_length_1m_3m_ratio,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE ((200 * count(*) FILTER (WHERE visit_length BETWEEN 181 AND 600) + count(*)) // (2 * count(*))) / 100.0 END AS visit_length_3m_10m_ratio,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE ((200 * count(*) FILTER (WHERE visit_length BETWEEN 601 AND 1800) + count(*)) // (2 * count(*))) / 100.0 END AS visit_length_10m_30m_ratio,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE ((200 * count(*) FILTER (WHERE visit_length >= 1801) + count(*)) // (2 * count(*))) / 100.0 END AS visit_length_30m_ratio,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE ((200 * count(*) FILTER (WHERE step_length BETWEEN 1 AND 3) + count(*)) // (2 * count(*))) / 100.0 END AS step_length_1_3_ratio,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE ((200 * count(*) FILTER (WHERE step_length BETWEEN 4 AND 6) + count(*)) // (2 * count(*))) / 100.0 END AS step_length_4_6_ratio,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE ((200 * count(*) FILTER (WHERE step_length BETWEEN 7 AND 9) + count(*)) // (2 * count(*))) / 100.0 END AS step_length_7_9_ratio,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE ((200 * count(*) FILTER (WHERE step_length BETWEEN 10 AND 30) + count(*)) // (2 * count(*))) / 100.0 END AS step_length_10_30_ratio,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE ((200 * count(*) FILTER (WHERE step_length BETWEEN 31 AND 60) + count(*)) // (2 * count(*))) / 100.0 END AS step_length_30_60_ratio,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE ((200 * count(*) FILTER (WHERE step_length >= 61) + count(*)) // (2 * count(*))) / 100.0 END AS step_length_60_ratio
FROM per_day GROUP BY date
