WITH made AS (
  SELECT DISTINCT action_id, session_id, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS made_at, search_keyword, click_product_id,
    order_product_ids, pay_product_ids
  FROM user_visit_action WHERE try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY made_at, action_id) AS place FROM made),
searches AS (
  SELECT session_id, search_keyword, place, lead(place, 1, 1000000000) OVER (PARTITION BY session_id ORDER BY place) AS next_search
  FROM ranked WHERE search_keyword <> ''
),
led AS (
  SELECT s.session_id, s.place, s.search_keyword,
    bool_or(r.click_product_id IS NOT NULL) AS clicked,
    bool_or(coalesce(replace(r.order_product_ids, ',', ''), '') <> '') AS ordered,
    bool_or(coalesce(replace(r.pay_product_ids, ',', ''), '') <> '') AS paid
  FROM searches s LEFT JOIN ranked r ON r.session_id = s.session_id AND r.place > s.place AND r.place < s.next_search
  GROUP BY ALL
)
SELECT search_keyword, count(*) AS searches, count(*) FILTER (clicked) AS clicked, count(*) FILTER (ordered) AS ordered,
  count(*) FILTER (paid) AS paid
FROM led GROUP BY search_keyword
