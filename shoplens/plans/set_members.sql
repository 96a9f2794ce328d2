WITH g AS (
  SELECT key, member, arg_max(op, seq) AS last_op FROM kv_changes
  WHERE starts_with(key, 'tags:') AND op IN ('add', 'rem') GROUP BY key, member
),
members AS (
  SELECT key, member, CAST(count(*) OVER (PARTITION BY key) AS BIGINT) AS set_size FROM g WHERE last_op = 'add'
)
SELECT * FROM members
