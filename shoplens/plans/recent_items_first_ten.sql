SELECT key, position, member, list_length FROM (
  SELECT key, member, CAST(row_number() OVER (PARTITION BY key ORDER BY seq DESC) - 1 AS BIGINT) AS position,
    CAST(count(*) OVER (PARTITION BY key) AS BIGINT) AS list_length
  FROM kv_changes WHERE op = 'push' AND starts_with(key, 'recent:')
) WHERE position BETWEEN 0 AND 9
