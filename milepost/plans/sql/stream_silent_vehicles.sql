-- Reports outside the exit lane that five silent minutes follow.
WITH corrected AS (
  SELECT * FROM position_reports QUALIFY seq = max(seq) OVER (PARTITION BY vid, time_s)
)
SELECT vid, time_s, time_s::BIGINT + 300 AS due_s, xway, dir, seg, pos
FROM (SELECT *, lead(time_s) OVER (PARTITION BY vid ORDER BY time_s) AS next_s FROM corrected)
WHERE lane <> 4 AND (next_s IS NULL OR next_s > due_s)
  AND due_s < (SELECT max(time_s) FROM position_reports)
