-- The last report of each vehicle and second, with the one before it.
WITH corrected AS (
  SELECT * FROM position_reports QUALIFY seq = max(seq) OVER (PARTITION BY vid, time_s)
)
SELECT *, time_s::BIGINT - prev.time_s AS step_s, pos::BIGINT - prev.pos AS step_ft,
       xway = prev.xway AND dir = prev.dir AS on_course
FROM (SELECT *, lag(c) OVER (PARTITION BY vid ORDER BY time_s) AS prev FROM corrected c)
