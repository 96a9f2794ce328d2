WITH docs AS MATERIALIZED (
  SELECT row_number() OVER () AS doc, label, sentence,
    list_filter(regexp_split_to_array(lower(sentence), '\s+'), lambda x: x <> '') AS terms
  FROM review_corpus WHERE sentence IS NOT NULL
),
words AS (SELECT doc, label, unnest(terms) AS term FROM docs),
counts AS (SELECT label, term, count(*) AS n FROM words GROUP BY ALL),
labels AS (
  SELECT label, count(*) AS d, coalesce((SELECT sum(n) FROM counts c WHERE c.label = docs.label), 0) AS n FROM docs GROUP BY label
),
scores AS (
  SELECT doc, l.label, ln(l.d / (SELECT count(*) FROM docs)) + coalesce((
    SELECT sum(ln((coalesce(c.n, 0) + 1) / (l.n + (SELECT count(DISTINCT term) FROM words))))
    FROM words w LEFT JOIN counts c ON c.term = w.term AND c.label = l.label WHERE w.doc = docs.doc
  ), 0) AS score
  FROM docs, labels l
)
SELECT docs.label, sentence, s.label AS predicted_label, s.score
FROM docs JOIN (SELECT *, row_number() OVER (PARTITION BY doc ORDER BY round(score, 9) DESC, label) AS rn FROM scores) s ON s.doc = docs.doc AND rn = 1
