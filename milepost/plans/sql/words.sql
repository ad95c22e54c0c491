-- The words of each line. Unicode lower-cases İ to i and a separating dot; DuckDB omits the dot.
SELECT line_no, time_s, feed, generate_subscripts(words, 1)::INT AS word_no, unnest(words) AS word
FROM (
  SELECT *, regexp_extract_all(lower(replace(line, 'İ', 'i ')), '[a-z0-9_]+') AS words
  FROM text_lines
)
