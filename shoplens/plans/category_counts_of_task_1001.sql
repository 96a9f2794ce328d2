WITH sessions AS (
  SELECT
    session_id,
    min(user_id) AS user_id,
    coalesce(list_sort(list_distinct(list(search_keyword) FILTER (WHERE search_keyword <> ''))), []::VARCHAR[]) AS search_keywords,
    coalesce(list_sort(list_distinct(list(click_category_id) FILTER (WHERE click_product_id IS NOT NULL))), []::BIGINT[]) AS click_category_ids,
    min(ts) AS start_time,
    coalesce(CAST(epoch(max(ts)) - epoch(min(ts)) AS BIGINT), 0) AS visit_length,
    CAST(count(DISTINCT action_id) AS BIGINT) AS step_length
  FROM (SELECT *, CASE WHEN regexp_full_match(action_time, '\d{4}-\d{2}-\d{2} \d{1,2}:\d{2}:\d{2}') THEN try_strptime(action_time, '%Y-%m-%d %-H:%M:%S') END AS ts FROM user_visit_action WHERE date BETWEEN '2026-03-01' AND '2026-03-31')
  GROUP BY session_id
),
cohort AS (
  SELECT s.*, u.age, u.professional, u.city, u.sex
  FROM sessions s JOIN user_info u ON s.user_id = u.user_id
  WHERE u.age BETWEEN 10 AND 50
),
details AS (
  SELECT DISTINCT a.* FROM user_visit_action a
  WHERE a.date BETWEEN '2026-03-01' AND '2026-03-31' AND a.session_id IN (SELECT session_id FROM cohort)
),
listed AS (
  SELECT DISTINCT action_id, TRY_CAST(p AS BIGINT) AS category_id, kind FROM (
    SELECT action_id, unnest(string_split(order_category_ids, ',')) AS p, 'order' AS kind FROM details WHERE order_category_ids IS NOT NULL
    UNION ALL
    SELECT action_id, unnest(string_split(pay_category_ids, ',')) AS p, 'pay' AS kind FROM details WHERE pay_category_ids IS NOT NULL
  ) WHERE p <> ''
),
events AS (
  SELECT click_category_id AS category_id, 'click' AS kind FROM details
  WHERE click_product_id IS NOT NULL AND click_category_id IS NOT NULL
  UNION ALL
  SELECT category_id, kind FROM listed WHERE category_id IS NOT NULL
),
counts AS (
  SELECT category_id,
    CAST(count(*) FILTER (WHERE kind = 'click') AS BIGINT) AS click_count,
    CAST(count(*) FILTER (WHERE kind = 'order') AS BIGINT) AS order_count,
    CAST(count(*) FILTER (WHERE kind = 'pay') AS BIGINT) AS pay_count
  FROM events GROUP BY category_id
)
SELECT * FROM counts
