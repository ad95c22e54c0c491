-- Traffic in and behind each stop's segment, during the stop and overall.
WITH episodes AS (
  $accident_episodes
), behind AS (
  SELECT episode_id, e.xway, e.dir, e.seg, r.vid, spd,
         r.vid <> e.vid AND time_s BETWEEN time1 AND time2 AS affected
  FROM (SELECT *, seg + unnest(range(3)) * if(dir = 0, -1, 1) AS near_seg FROM episodes) e
  JOIN position_reports r ON r.xway = e.xway AND r.dir = e.dir AND r.seg = near_seg
)
SELECT episode_id, xway, dir, seg, count(*) FILTER (affected) AS n_reports,
       count(DISTINCT vid) FILTER (affected) AS n_vehicles, avg(spd) FILTER (affected) AS avg_spd,
       avg(spd) AS usual_spd
FROM behind GROUP BY ALL
