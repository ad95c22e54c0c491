-- Summaries of every four consecutive arrivals of a vehicle.
SELECT seq, vid, min(time_s) OVER w AS time1, max(time_s) OVER w AS time2,
       avg(spd) OVER w AS avg_spd, spd::BIGINT - first(spd) OVER w AS spd_change,
       max(pos::BIGINT) OVER w - min(pos) OVER w AS pos_span
FROM position_reports
WINDOW w AS (PARTITION BY vid ORDER BY seq ROWS 3 PRECEDING)
QUALIFY count(*) OVER w = 4
