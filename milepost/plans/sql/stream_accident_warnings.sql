-- Reports shortly after and behind another vehicle's alarm.
WITH alarms AS (
  SELECT * FROM position_reports
  WINDOW w AS (PARTITION BY vid ORDER BY time_s, seq ROWS 3 PRECEDING)
  QUALIFY count(*) OVER w = 4 AND min(pos) OVER w = max(pos) OVER w
), zones AS (
  SELECT *, seg - ahead * if(dir = 0, 1, -1) AS warned_seg
  FROM (SELECT *, unnest(range(5)) AS ahead FROM alarms)
)
SELECT r.seq, r.vid, r.time_s, r.xway, r.dir, r.seg, arg_min(z.seg, ahead) AS accident_seg
FROM position_reports r
JOIN zones z ON z.xway = r.xway AND z.dir = r.dir AND warned_seg = r.seg
WHERE z.vid <> r.vid AND r.time_s::BIGINT - z.time_s BETWEEN 1 AND 60
GROUP BY ALL
