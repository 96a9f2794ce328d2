SELECT seq, key, value AS delta, CAST(coalesce(sum(CAST(value AS DECIMAL(38, 12))) OVER (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS DOUBLE) AS balance
FROM kv_changes WHERE op = 'incr'
