-- Windows of four arrivals at one position.
SELECT min(time_s) OVER w AS time1, max(time_s) OVER w AS time2, vid,
       first(xway) OVER w AS xway, first(seg) OVER w AS seg, first(dir) OVER w AS dir, pos
FROM position_reports
WINDOW w AS (PARTITION BY vid ORDER BY seq ROWS 3 PRECEDING)
QUALIFY count(*) OVER w = 4 AND min(pos) OVER w = max(pos) OVER w
