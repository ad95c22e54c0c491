-- The ten greatest rises of each day.
WITH tokens AS (
  $words
), daily AS (
  SELECT floor(time_s / 86400)::INT AS day_no, word, count(*) AS count
  FROM tokens WHERE time_s IS NOT NULL GROUP BY ALL
), rises AS (
  SELECT d.*, coalesce(p.count, 0) AS previous_count, d.count - previous_count AS rise
  FROM daily d LEFT JOIN daily p ON p.word = d.word AND p.day_no = d.day_no - 1
)
SELECT day_no, (row_number() OVER (PARTITION BY day_no ORDER BY rise DESC, word))::INT AS rank_no,
       word, count, previous_count, rise
FROM rises WHERE rise > 0 QUALIFY rank_no <= 10
