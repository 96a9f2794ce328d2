WITH t AS (SELECT DISTINCT action_id, CASE WHEN regexp_full_match(action_time, '\d{4}-\d{2}-\d{2} \d{1,2}:\d{2}:\d{2}') THEN try_strptime(action_time, '%Y-%m-%d %-H:%M:%S') END AS t FROM user_visit_action),
ref AS (SELECT TIMESTAMP '2026-03-31 12:00:00' AS r)
SELECT action_id,
  coalesce(t < r, false) AS is_before, coalesce(t > r, false) AS is_after,
  CASE WHEN t IS NULL THEN 0 ELSE CAST(floor(epoch_us(r - t) / 1000000) AS BIGINT) END AS seconds_before,
  coalesce(CAST(t AS DATE) = CAST(r AS DATE), false) AS is_today,
  coalesce(CAST(t AS DATE) = CAST(r AS DATE) - 1, false) AS is_yesterday
FROM t, ref
