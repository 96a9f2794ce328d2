WITH paid AS (
  SELECT DISTINCT action_id, user_id, TRY_CAST(date AS DATE) AS day,
    len(list_distinct(list_transform(list_filter(string_split(pay_product_ids, ','), lambda x: regexp_full_match(x, '[0-9]+')), lambda x: CAST(x AS BIGINT)))) AS n
  FROM user_visit_action WHERE user_id IS NOT NULL AND regexp_full_match(date, '\d{4}-\d\d-\d\d')
),
buyers AS (
  SELECT user_id, max(day) AS last_purchase, count(*) AS purchases, CAST(sum(n) AS BIGINT) AS items
  FROM paid WHERE n > 0 AND day IS NOT NULL GROUP BY user_id
)
SELECT *,
  CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY items) - 1) // count(*) OVER () AS INTEGER) AS volume_score
FROM buyers
