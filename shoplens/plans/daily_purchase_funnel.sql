WITH per_session AS (
  SELECT date, session_id,
    bool_or(search_keyword IS NOT NULL AND search_keyword <> '') AS searched,
    bool_or(click_product_id IS NOT NULL) AS clicked,
    bool_or(order_category_ids IS NOT NULL) AS ordered,
    bool_or(pay_category_ids IS NOT NULL) AS paid
  FROM user_visit_action GROUP BY date, session_id
)
SELECT date, CAST(count(*) AS BIGINT) AS sessions,
  CAST(count(*) FILTER (WHERE searched) AS BIGINT) AS searched,
  CAST(count(*) FILTER (WHERE clicked) AS BIGINT) AS clicked,
  CAST(count(*) FILTER (WHERE ordered) AS BIGINT) AS ordered,
  CAST(count(*) FILTER (WHERE paid) AS BIGINT) AS paid
FROM per_session GROUP BY date
