WITH acts AS (
  SELECT DISTINCT session_id, action_id, page_id, ts FROM (
    SELECT *, CASE WHEN regexp_full_match(action_time, '\d{4}-\d{2}-\d{2} \d{1,2}:\d{2}:\d{2}') THEN try_strptime(action_time, '%Y-%m-%d %-H:%M:%S') END AS ts FROM user_visit_action WHERE date BETWEEN '2026-03-01' AND '2026-03-31'
  ) WHERE page_id IS NOT NULL AND ts IS NOT NULL
),
pairs AS (
  SELECT page_id, lead(page_id) OVER (PARTITION BY session_id ORDER BY ts, action_id) AS next_page FROM acts
),
flow(step_no, a, b) AS (VALUES (1, 1, 2), (2, 2, 3), (3, 3, 4)),
counted AS (
  SELECT f.step_no, f.a, f.b, CAST(count(p.page_id) AS BIGINT) AS pair_count
  FROM flow f LEFT JOIN pairs p ON p.page_id = f.a AND p.next_page = f.b
  GROUP BY 1, 2, 3
),
chain AS (
  SELECT *, CASE WHEN step_no = 1 THEN (SELECT count(*) FROM acts WHERE page_id = 1)
                 ELSE lag(pair_count) OVER (ORDER BY step_no) END AS divisor
  FROM counted
)
SELECT CAST(1001 AS BIGINT) AS task_id, CAST(step_no AS INTEGER) AS step_no, a || '_' || b AS step, pair_count,
  CASE WHEN divisor = 0 THEN NULL ELSE ((200 * pair_count + divisor) // (2 * divisor)) / 100.0 END AS convert_rate
FROM chain
