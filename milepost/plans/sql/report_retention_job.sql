-- The reports from day 21 on, and all older ones on which a detector's finding rests.
WITH moves AS (
  SELECT *, pos <> lag(pos) OVER (PARTITION BY vid ORDER BY seq) AS moved FROM position_reports
), runs AS (
  SELECT *, count_if(moved IS TRUE) OVER (PARTITION BY vid ORDER BY seq) AS run_no FROM moves
), in_visits AS (
  SELECT r.seq
  FROM position_reports r JOIN ($corridor_visits) v
    ON r.vid = v.vid AND r.time_s BETWEEN v.time1 AND v.time2
  WHERE v.complete AND r.seg BETWEEN 52 AND 56
), judged AS (
  SELECT seq, time_s, vid, spd, xway, lane, dir, seg, pos, spd > 90 AS for_fine,
         count(*) OVER (PARTITION BY vid, run_no) >= 4 AS for_accident,
         seq IN (SELECT seq FROM in_visits) AS for_average
  FROM runs
)
SELECT * FROM judged WHERE time_s >= 21 * 86400 OR for_fine OR for_accident OR for_average
