WITH g AS (
  SELECT key, member, arg_max(op, seq) AS last_op FROM kv_changes
  WHERE starts_with(key, 'tags:') AND op IN ('add', 'rem') GROUP BY key, member
),
members AS (
  SELECT key, member, CAST(count(*) OVER (PARTITION BY key) AS BIGINT) AS set_size FROM g WHERE last_op = 'add'
),
keys AS (SELECT DISTINCT key FROM members),
pairs AS (SELECT key AS left_key, lead(key) OVER (ORDER BY key) AS right_key FROM keys),
l AS (SELECT p.left_key, p.right_key, m.member FROM pairs p JOIN members m ON m.key = p.left_key WHERE p.right_key IS NOT NULL),
r AS (SELECT p.left_key, p.right_key, m.member FROM pairs p JOIN members m ON m.key = p.right_key WHERE p.right_key IS NOT NULL)
SELECT coalesce(l.left_key, r.left_key) AS left_key, coalesce(l.right_key, r.right_key) AS right_key,
  CASE WHEN l.left_key IS NOT NULL THEN l.member ELSE r.member END AS member,
  l.left_key IS NOT NULL AS in_left, r.left_key IS NOT NULL AS in_right
FROM l FULL OUTER JOIN r ON l.left_key = r.left_key AND l.right_key = r.right_key AND l.member IS NOT DISTINCT FROM r.member
