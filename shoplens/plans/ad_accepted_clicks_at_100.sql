WITH msgs AS (
  SELECT DISTINCT kafka_partition, kafka_offset, msg_value, published_at AT TIME ZONE 'UTC' AS published_at FROM ad_click_message
),
parts AS (
  SELECT *, regexp_split_to_array(regexp_replace(msg_value, '^\s+|\s+$', '', 'g'), '\s+') AS f FROM msgs
),
clicks AS (
  SELECT kafka_partition, kafka_offset,
    make_timestamp(CAST(f[1] AS BIGINT) * 1000) AS event_time,
    strftime(make_timestamp(CAST(f[1] AS BIGINT) * 1000), '%Y-%m-%d') AS date,
    f[2] AS province, f[3] AS city, CAST(f[4] AS BIGINT) AS user_id, CAST(f[5] AS BIGINT) AS ad_id, published_at
  FROM parts
  WHERE msg_value <> '' AND len(f) = 5
    AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[5], '[+-]?[0-9]+') AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY date, user_id, ad_id ORDER BY event_time, kafka_partition, kafka_offset) AS rn FROM clicks
),
blacklist AS (
  SELECT user_id, min(event_time) AS blacklisted_at FROM ranked WHERE rn = 100 GROUP BY user_id
),
accepted AS (
  SELECT c.* FROM clicks c LEFT JOIN blacklist b ON c.user_id = b.user_id
  WHERE b.blacklisted_at IS NULL OR c.event_time <= b.blacklisted_at
)
SELECT * FROM accepted
