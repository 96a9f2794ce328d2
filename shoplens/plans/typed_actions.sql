SELECT action_id, TRY_CAST(date AS DATE) AS action_date, user_id, session_id, page_id,
  CASE WHEN regexp_full_match(action_time, '\d{4}-\d{2}-\d{2} \d{1,2}:\d{2}:\d{2}') THEN try_strptime(action_time, '%Y-%m-%d %-H:%M:%S') END AS action_ts,
  nullif(search_keyword, '') AS search_keyword, click_category_id, click_product_id,
  CASE WHEN trim(order_category_ids, ',') <> '' THEN list_transform(string_split(trim(order_category_ids, ','), ','), lambda x: TRY_CAST(x AS BIGINT)) END AS order_category_ids,
  CASE WHEN trim(order_product_ids, ',') <> '' THEN list_transform(string_split(trim(order_product_ids, ','), ','), lambda x: TRY_CAST(x AS BIGINT)) END AS order_product_ids,
  CASE WHEN trim(pay_category_ids, ',') <> '' THEN list_transform(string_split(trim(pay_category_ids, ','), ','), lambda x: TRY_CAST(x AS BIGINT)) END AS pay_category_ids,
  CASE WHEN trim(pay_product_ids, ',') <> '' THEN list_transform(string_split(trim(pay_product_ids, ','), ','), lambda x: TRY_CAST(x AS BIGINT)) END AS pay_product_ids,
  city_id
FROM user_visit_action
