WITH clicks AS (
  SELECT DISTINCT a.action_id, a.click_product_id AS product_id, c.city_name, c.area, c.area_level
  FROM user_visit_action a JOIN city_info c ON a.city_id = c.city_id
  WHERE a.date BETWEEN '2026-03-01' AND '2026-03-31' AND a.click_product_id IS NOT NULL
),
per_product AS (
  SELECT area, area_level, product_id, CAST(count(DISTINCT action_id) AS BIGINT) AS click_count,
    array_to_string(list_sort(list_distinct(list(city_name))), ',') AS city_infos
  FROM clicks GROUP BY 1, 2, 3
),
top AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY area ORDER BY click_count DESC, product_id) AS rn FROM per_product) WHERE rn <= 3
)
SELECT CAST(1001 AS BIGINT) AS task_id, t.area, t.area_level, t.product_id, t.city_infos, t.click_count, p.product_name,
  CASE WHEN json_valid(p.extend_info) AND json_extract_string(p.extend_info, '$.product_status') IN ('0', '1')
            AND json_type(p.extend_info, '$.product_status') IN ('UBIGINT', 'BIGINT', 'VARCHAR')
       THEN json_extract_string(p.extend_info, '$.product_status') END AS product_status
FROM top t LEFT JOIN product_info p ON t.product_id = p.product_id
