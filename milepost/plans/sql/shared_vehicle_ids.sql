-- Vehicles with steps too long for their duration.
WITH steps AS (
  SELECT vid, time_s, abs(pos::BIGINT - lag(pos) OVER w) AS feet,
         feet > 5280 + 220 * (time_s::BIGINT - lag(time_s) OVER w) AS jump
  FROM position_reports
  WINDOW w AS (PARTITION BY vid ORDER BY time_s, seq)
)
SELECT vid, count(feet) AS n_steps, count(*) FILTER (jump) AS n_jumps,
       min(time_s) FILTER (jump) AS first_jump_s, max(time_s) FILTER (jump) AS last_jump_s,
       max(feet) FILTER (jump) AS max_jump_ft
FROM steps GROUP BY vid HAVING n_jumps > 0
