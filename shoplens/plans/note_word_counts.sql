SELECT word, CAST(count(*) AS BIGINT) AS word_count FROM (
  SELECT unnest(string_split_regex(value, '[, ]')) AS word FROM note_lines
) WHERE word <> '' GROUP BY word
