SELECT label, token FROM (SELECT label, unnest(string_split(sentence, ' ')) AS token FROM review_corpus WHERE sentence IS NOT NULL) WHERE token <> ''
