SELECT CAST(product_id AS VARCHAR) AS product_id, 'null' AS company_name, coalesce(extend_info, 'null') AS product_info, 'null' AS direction
FROM product_info
