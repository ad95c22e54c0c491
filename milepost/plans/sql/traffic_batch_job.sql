-- The findings of all three detectors in the valid lines.
WITH position_reports AS (
  SELECT line_no AS seq, * FROM ($report_ingest)
)
SELECT detector, time1, time2, vid, xway, seg, dir, pos, spd, avg_spd
FROM (
  SELECT 'speedfines' AS detector, time_s AS time1, * FROM ($speed_fines)
  UNION ALL BY NAME
  SELECT 'accidents' AS detector, * FROM ($accidents)
  UNION ALL BY NAME
  SELECT 'avgspeedfines' AS detector, * FROM ($average_speeds)
)
