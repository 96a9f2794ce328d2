WITH docs AS MATERIALIZED (
  SELECT row_number() OVER () AS doc, label, sentence,
    list_filter(regexp_split_to_array(lower(sentence), '\s+'), lambda x: x <> '') AS terms
  FROM review_corpus WHERE sentence IS NOT NULL
),
n AS (SELECT count(*) AS n FROM docs),
freq AS (
  SELECT term, CAST(count(*) AS BIGINT) AS doc_freq FROM (SELECT doc, unnest(list_distinct(terms)) AS term FROM docs) GROUP BY term
),
idf AS (SELECT term, doc_freq, ln((n.n + 1) / (doc_freq + 1)) AS idf FROM freq, n)
SELECT term, doc_freq, idf FROM idf
