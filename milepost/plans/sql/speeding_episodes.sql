-- Runs of reports above the limit.
WITH marked AS (
  SELECT *, lag(spd) OVER w > 90 AND time_s::BIGINT - lag(time_s) OVER w <= 31 AS continues
  FROM position_reports
  WINDOW w AS (PARTITION BY vid ORDER BY time_s, seq)
  QUALIFY spd > 90
), numbered AS (
  SELECT *, count_if(continues IS NOT TRUE) OVER w AS run_no, row_number() OVER w AS n
  FROM marked
  WINDOW w AS (PARTITION BY vid ORDER BY time_s, seq)
)
SELECT arg_min(seq, n) AS offence_id, vid, min(time_s) AS time1, max(time_s) AS time2,
       arg_min(xway, n) AS xway, arg_min(dir, n) AS dir, arg_min(seg, n) AS first_seg,
       arg_max(seg, n) AS last_seg, count(*) AS n_reports, max(spd) AS max_spd
FROM numbered GROUP BY vid, run_no
