-- The three detectors' findings per vehicle.
WITH accidents AS (
  $accidents
), visits AS (
  $average_speeds
)
SELECT vid, count(*) AS n_reports, count(*) FILTER (spd > 90) AS n_fines,
       (SELECT count(*) FROM accidents a WHERE a.vid = r.vid) AS n_accidents,
       (SELECT count(*) FROM visits v WHERE v.vid = r.vid) AS n_passages,
       (SELECT max(avg_spd) FROM visits v WHERE v.vid = r.vid) AS max_avg_spd
FROM position_reports r GROUP BY vid
