WITH z AS (
  SELECT * FROM kv_changes
  WHERE starts_with(key, 'rank:') AND op IN ('zadd', 'zincr', 'zrem') AND (op = 'zrem' OR value IS NOT NULL)
),
lr AS (SELECT key, member, max(seq) AS last_rem FROM z WHERE op = 'zrem' GROUP BY key, member),
alive AS (
  SELECT z.* FROM z LEFT JOIN lr ON z.key = lr.key AND z.member IS NOT DISTINCT FROM lr.member
  WHERE z.op <> 'zrem' AND (lr.last_rem IS NULL OR z.seq > lr.last_rem)
),
la AS (SELECT key, member, max(seq) AS last_add FROM alive WHERE op = 'zadd' GROUP BY key, member),
scores AS (
  SELECT a.key, a.member,
    CAST(sum(CASE WHEN a.op = 'zadd' AND a.seq = la.last_add THEN CAST(a.value AS DECIMAL(38, 12))
             WHEN a.op = 'zincr' AND (la.last_add IS NULL OR a.seq > la.last_add) THEN CAST(a.value AS DECIMAL(38, 12)) END) AS DOUBLE) AS score
  FROM alive a LEFT JOIN la ON a.key = la.key AND a.member IS NOT DISTINCT FROM la.member
  GROUP BY a.key, a.member
)
SELECT key, member, score,
  CAST(row_number() OVER (PARTITION BY key ORDER BY score, member NULLS LAST) - 1 AS BIGINT) AS rank,
  CAST(count(*) OVER (PARTITION BY key) AS BIGINT) AS member_count
FROM scores
