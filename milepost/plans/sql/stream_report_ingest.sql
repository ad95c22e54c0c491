-- The first line of each distinct report.
SELECT min(line_no) AS line_no, time_s, vid, spd, xway, lane, dir, seg, pos
FROM ($report_ingest) GROUP BY ALL
