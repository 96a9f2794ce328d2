WITH active AS (
  SELECT DISTINCT user_id, TRY_CAST(date AS DATE) AS day FROM user_visit_action
  WHERE user_id IS NOT NULL AND regexp_full_match(date, '\d{4}-\d\d-\d\d') AND TRY_CAST(date AS DATE) IS NOT NULL
),
firsts AS (SELECT user_id, min(day) AS first_day FROM active GROUP BY user_id),
sizes AS (SELECT first_day, count(*) AS cohort_size FROM firsts GROUP BY first_day)
SELECT f.first_day, CAST(day - f.first_day AS INTEGER) AS day_offset, cohort_size, count(*) AS active_users
FROM active JOIN firsts f USING (user_id) JOIN sizes s ON s.first_day = f.first_day GROUP BY ALL
