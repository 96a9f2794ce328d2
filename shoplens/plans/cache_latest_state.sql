WITH r AS (
  SELECT key, seq, op, value,
    row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn,
    lead(op) OVER (PARTITION BY key ORDER BY seq DESC) AS prev_op,
    lead(value) OVER (PARTITION BY key ORDER BY seq DESC) AS prev_value
  FROM kv_changes WHERE starts_with(key, 'cache:') AND op IN ('set', 'del')
)
SELECT key, value, CASE WHEN prev_op = 'set' THEN prev_value END AS previous_value, seq AS last_seq
FROM r WHERE rn = 1 AND op = 'set'
