-- Broken rules, copies and conflicts per day and road.
WITH marked AS (
  SELECT *,
         seq > min(seq) OVER (PARTITION BY time_s, vid, spd, xway, lane, dir, seg, pos) AS resent,
         seq > min(seq) OVER (PARTITION BY time_s, vid, xway) AS repeated
  FROM position_reports
)
SELECT floor(time_s / 86400)::INT AS day_no, xway, count(*) AS n_reports,
       count(*) FILTER (spd NOT BETWEEN 0 AND 100) AS bad_spd,
       count(*) FILTER (lane NOT BETWEEN 0 AND 4) AS bad_lane,
       count(*) FILTER (dir NOT IN (0, 1)) AS bad_dir,
       count(*) FILTER (seg NOT BETWEEN 0 AND 99) AS bad_seg,
       count(*) FILTER (pos NOT BETWEEN 0 AND 527999) AS bad_pos,
       count(*) FILTER (seg <> floor(pos / 5280)) AS seg_mismatch,
       count(*) FILTER (resent) AS n_resent,
       count(DISTINCT (vid, time_s)) FILTER (repeated AND NOT resent) AS n_conflicts
FROM marked GROUP BY ALL
