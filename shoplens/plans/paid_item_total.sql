SELECT CAST(sum(n) FILTER (WHERE n > 0) AS BIGINT) AS paid_items FROM (
  SELECT len(list_filter(string_split(pay_product_ids, ','), lambda x: x <> '')) AS n
  FROM (SELECT DISTINCT action_id, pay_product_ids FROM user_visit_action) WHERE pay_product_ids IS NOT NULL
)
