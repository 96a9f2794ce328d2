SELECT * FROM user_visit_action WHERE date BETWEEN '2026-03-01' AND '2026-03-10'
UNION ALL
SELECT * FROM user_visit_action WHERE date BETWEEN '2026-03-08' AND '2026-03-15'
