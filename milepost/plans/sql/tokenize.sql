-- The words of each line, in order.
WITH tokens AS (
  $words
)
SELECT line_no, word_no, word FROM tokens
