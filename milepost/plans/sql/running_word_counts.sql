-- Each occurrence's rank among those of its word.
WITH tokens AS (
  $words
)
SELECT line_no, word_no, word,
       row_number() OVER (PARTITION BY word ORDER BY line_no, word_no) AS count
FROM tokens
