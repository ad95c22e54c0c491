-- The last version of each vehicle's report for a second.
SELECT vid, time_s, seq, spd, xway, lane, dir, seg, pos,
       min(seq) OVER w AS first_seq, count(*) OVER w AS n_received
FROM position_reports
WINDOW w AS (PARTITION BY vid, time_s)
QUALIFY seq = max(seq) OVER w
