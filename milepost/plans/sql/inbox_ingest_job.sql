-- Every invalid line, and the first arrival of each distinct report, with file and line.
WITH traced AS (
  SELECT line_no, file_name, coalesce(line, '') AS line,
         row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS file_line
  FROM report_lines
)
SELECT file_name, file_line, if(vid IS NULL, 'rejected', 'stored') AS status,
       if(vid IS NULL, line, NULL) AS line, time_s, vid, spd, xway, lane, dir, seg, pos
FROM traced LEFT JOIN ($report_ingest) USING (line_no, file_name)
QUALIFY vid IS NULL OR row_number() OVER (
  PARTITION BY time_s, vid, spd, xway, lane, dir, seg, pos ORDER BY file_name, traced.file_line
) = 1
