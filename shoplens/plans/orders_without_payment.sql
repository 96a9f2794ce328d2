WITH made AS (
  SELECT DISTINCT action_id, user_id, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS time, order_product_ids, pay_product_ids
  FROM user_visit_action WHERE user_id IS NOT NULL AND try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
ordered AS (
  SELECT DISTINCT action_id, user_id, time, CAST(piece AS BIGINT) AS product_id
  FROM (SELECT *, unnest(string_split(order_product_ids, ',')) AS piece FROM made) WHERE regexp_full_match(piece, '[0-9]+')
),
paid AS (
  SELECT DISTINCT action_id, user_id, time, CAST(piece AS BIGINT) AS product_id
  FROM (SELECT *, unnest(string_split(pay_product_ids, ',')) AS piece FROM made) WHERE regexp_full_match(piece, '[0-9]+')
)
SELECT user_id, product_id, any_value(product_name) AS product_name, count(*) AS open_orders, max(time) AS last_order_time
FROM ordered o LEFT JOIN product_info USING (product_id)
WHERE NOT EXISTS (
  FROM paid p WHERE p.user_id = o.user_id AND p.product_id = o.product_id AND (p.time, p.action_id) >= (o.time, o.action_id)
)
GROUP BY user_id, product_id
