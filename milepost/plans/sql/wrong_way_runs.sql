-- Runs of steps against the reported direction.
WITH steps AS (
  $steps
), marked AS (
  SELECT *, coalesce(
           step_s <= 31 AND on_course AND (dir = 0 AND step_ft < 0 OR dir = 1 AND step_ft > 0),
           false
         ) AS wrong
  FROM steps
)
SELECT vid, min(time_s) AS time1, max(time_s) AS time2, any_value(xway) AS xway,
       any_value(dir) AS dir, arg_min(pos, time_s) AS first_pos, arg_max(pos, time_s) AS last_pos,
       count(*) AS n_reports
FROM (
  SELECT *, count_if(NOT wrong) OVER (PARTITION BY vid ORDER BY time_s) AS run_no FROM marked
)
GROUP BY vid, run_no HAVING n_reports >= 4
