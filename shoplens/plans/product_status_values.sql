SELECT product_id, product_name,
  CASE WHEN json_valid(extend_info) AND json_extract_string(extend_info, '$.product_status') IN ('0', '1')
            AND json_type(extend_info, '$.product_status') IN ('UBIGINT', 'BIGINT', 'VARCHAR')
       THEN CAST(json_extract_string(extend_info, '$.product_status') AS INTEGER) END AS product_status
FROM product_info
