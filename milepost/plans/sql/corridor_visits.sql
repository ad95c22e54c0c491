-- All visits with their missing segments.
WITH breaks AS (
  SELECT *, time_s::BIGINT - lag(time_s) OVER w > 31 AS is_break
  FROM position_reports WHERE seg BETWEEN 52 AND 56
  WINDOW w AS (PARTITION BY vid ORDER BY time_s, seq)
), visits AS (
  SELECT vid, min(time_s) AS time1, max(time_s) AS time2,
         arg_max(xway, seq) AS xway, arg_max(dir, seq) AS dir,
         avg(spd) AS avg_spd, count(DISTINCT seg) AS n_segs,
         count(*) AS n_reports, list(DISTINCT seg) AS segs
  FROM (
    SELECT *, count_if(is_break IS TRUE) OVER w AS visit_no
    FROM breaks
    WINDOW w AS (PARTITION BY vid ORDER BY time_s, seq)
  )
  GROUP BY vid, visit_no
)
SELECT vid, time1, time2, xway, dir, n_reports, avg_spd,
       coalesce(array_to_string([s FOR s IN range(52, 57) IF s NOT IN segs], ','), '')
         AS missing_segs,
       n_segs = 5 AS complete
FROM visits
