WITH r AS (
  SELECT key, seq, ts AT TIME ZONE 'UTC' AS ts, op, value,
    CASE WHEN op IN ('set', 'expire') THEN expires_at AT TIME ZONE 'UTC' END AS expiry
  FROM kv_changes
  WHERE starts_with(key, 'cache:') AND op IN ('set', 'del', 'expire', 'persist')
    AND (ts AT TIME ZONE 'UTC') <= TIMESTAMP '2026-03-25 00:00:00'
),
w AS (
  SELECT *, max(CASE WHEN op = 'set' THEN seq END) OVER (PARTITION BY key) AS last_set,
    lag(expiry) OVER (PARTITION BY key ORDER BY seq) AS prev_expiry
  FROM r
),
state AS (
  SELECT key, max(last_set) AS last_set,
    arg_max_null(value, seq) FILTER (WHERE op = 'set') AS value,
    bool_or(seq > last_set AND (op = 'del' OR prev_expiry <= ts)) AS killed,
    arg_max_null(expiry, seq) AS expiry
  FROM w GROUP BY key
)
SELECT key, value,
  CASE WHEN expiry IS NULL THEN -1 ELSE CAST(floor(epoch_us(expiry - TIMESTAMP '2026-03-25 00:00:00') / 1000000) AS BIGINT) END AS ttl_seconds
FROM state
WHERE last_set IS NOT NULL AND NOT coalesce(killed, false) AND (expiry IS NULL OR expiry > TIMESTAMP '2026-03-25 00:00:00')
