SELECT click_product_id AS product_id, CAST(count(DISTINCT action_id) AS BIGINT) AS click_count
FROM user_visit_action WHERE click_product_id IS NOT NULL GROUP BY 1
