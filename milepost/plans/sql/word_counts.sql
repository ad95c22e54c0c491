-- Occurrences per word.
-- Unicode lower-cases İ to i and a separating dot; DuckDB omits the dot.
SELECT word, count(*) AS count
FROM (
  SELECT unnest(regexp_extract_all(lower(replace(text, 'İ', 'i ')), '[a-z0-9_]+')) AS word FROM documents
)
GROUP BY word
