-- Each vehicle's newest report.
SELECT vid, time_s, spd, xway, lane, dir, seg, pos,
       min(time_s) OVER w AS first_time_s, count(*) OVER w AS n_reports
FROM position_reports
WINDOW w AS (PARTITION BY vid)
QUALIFY row_number() OVER (w ORDER BY time_s DESC, seq DESC) = 1
