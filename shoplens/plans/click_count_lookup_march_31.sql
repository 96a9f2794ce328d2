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
stored AS (
  SELECT date, user_id, ad_id, count(*) AS click_count FROM clicks
  WHERE published_at < TIMESTAMP '2026-03-31 00:00:00' GROUP BY 1, 2, 3
),
keys AS (SELECT DISTINCT date, user_id, ad_id FROM clicks WHERE published_at >= TIMESTAMP '2026-03-31 00:00:00')
SELECT k.date, k.user_id, k.ad_id, CAST(coalesce(s.click_count, 0) AS BIGINT) AS click_count
FROM keys k LEFT JOIN stored s USING (date, user_id, ad_id)
