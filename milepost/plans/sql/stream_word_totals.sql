-- Occurrences per feed and word.
WITH tokens AS (
  $words
)
SELECT feed, word, count(*) AS count, max(line_no) AS last_line_no FROM tokens GROUP BY ALL
