WITH details AS (SELECT DISTINCT * FROM user_visit_action),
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
SELECT category_id, click_count, order_count, pay_count,
  CAST(row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) AS BIGINT) AS rank
FROM counts
