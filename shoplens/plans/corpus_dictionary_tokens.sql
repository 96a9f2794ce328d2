WITH texts AS MATERIALIZED (SELECT row_number() OVER () AS id, sentence AS text FROM review_corpus WHERE sentence IS NOT NULL),
words AS (SELECT DISTINCT trim(word) AS word FROM seg_dictionary WHERE kind IN ('main', 'ext') AND trim(word) <> ''),
stops AS (SELECT DISTINCT lower(trim(word)) AS word FROM seg_dictionary WHERE kind = 'stop' AND trim(word) <> ''),
runs AS (
  SELECT id, row_number() OVER () AS run_id, run FROM (
    SELECT id, unnest(regexp_extract_all(text, '\p{Han}+|(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}])+')) AS run FROM texts
  )
),
places AS (SELECT id, run_id, run, unnest(generate_series(1, length(run))) AS start FROM runs WHERE regexp_full_match(run, '\p{Han}+')),
found AS (
  SELECT id, run_id, start, word FROM places, (SELECT DISTINCT length(word) AS size FROM words)
  JOIN words ON word = substr(run, start, size) WHERE start + size - 1 <= length(run)
),
covered AS (SELECT DISTINCT run_id, unnest(generate_series(start, start + length(word) - 1)) AS start FROM found),
tokens AS (
  SELECT id, word AS token FROM found
  UNION ALL SELECT id, substr(run, start, 1) FROM places p WHERE NOT EXISTS (FROM covered c WHERE c.run_id = p.run_id AND c.start = p.start)
  UNION ALL SELECT id, lower(run) FROM runs WHERE NOT regexp_full_match(run, '\p{Han}+')
),
kept AS MATERIALIZED (SELECT * FROM tokens WHERE token NOT IN (SELECT word FROM stops))
SELECT token, count(*) AS occurrences, count(DISTINCT id) AS documents FROM kept GROUP BY token
