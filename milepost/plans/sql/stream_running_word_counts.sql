-- The counts 1 to n for a word that occurs n times.
WITH tokens AS (
  $words
)
SELECT word, row_number() OVER (PARTITION BY word) AS count FROM tokens
