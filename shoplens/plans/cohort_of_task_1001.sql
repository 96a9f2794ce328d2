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
)
SELECT session_id, user_id, age, professional, city, sex, start_time, visit_length, step_length FROM cohort
