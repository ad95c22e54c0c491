-- A vehicle's consecutive reports, in time order, at one position.
WITH moves AS (
  SELECT *, pos <> lag(pos) OVER (PARTITION BY vid ORDER BY time_s, seq) AS moved
  FROM position_reports
), runs AS (
  SELECT vid, min(struct_pack(time_s, seq, xway, dir, seg, pos)) AS start,
         max(time_s) AS time2, count(*) AS n_reports, count(*) FILTER (spd > 0) AS n_moving
  FROM (
    SELECT *, count_if(moved IS TRUE) OVER (PARTITION BY vid ORDER BY time_s, seq) AS run_no
    FROM moves
  )
  GROUP BY vid, run_no
)
SELECT start.seq AS episode_id, vid, start.time_s AS time1, time2,
       start.xway, start.dir, start.seg, start.pos, n_reports, n_moving
FROM runs
