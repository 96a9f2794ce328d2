WITH f AS (
  SELECT key, member AS field, arg_max(op, seq) AS last_op, arg_max_null(value, seq) AS value
  FROM kv_changes WHERE starts_with(key, 'profile:') AND op IN ('hset', 'hdel') GROUP BY key, member
)
SELECT key, field, value, CAST(count(*) OVER (PARTITION BY key) AS BIGINT) AS field_count FROM f WHERE last_op = 'hset'
