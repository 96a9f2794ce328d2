WITH items AS (
  SELECT DISTINCT session_id, TRY_CAST(piece AS BIGINT) AS product
  FROM (SELECT session_id, unnest(string_split(pay_product_ids, ',')) AS piece FROM user_visit_action)
  WHERE regexp_full_match(piece, '[0-9]+') AND TRY_CAST(piece AS BIGINT) IS NOT NULL
),
n AS (SELECT count(DISTINCT session_id) AS n FROM items),
single AS (SELECT product, count(*) AS baskets FROM items GROUP BY product),
pairs AS (
  SELECT a.product AS product_a, b.product AS product_b, count(*) AS baskets_both
  FROM items a JOIN items b ON a.session_id = b.session_id AND a.product < b.product GROUP BY ALL
)
SELECT product_a, product_b, a.baskets AS baskets_a, b.baskets AS baskets_b, baskets_both,
  CAST(baskets_both AS DOUBLE) * n.n / (CAST(a.baskets AS DOUBLE) * b.baskets) AS lift
FROM pairs JOIN single a ON a.product = product_a JOIN single b ON b.product = product_b, n
