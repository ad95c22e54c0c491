-- Each file's first invalid line, or else its findings. The file is made part of the vehicle id.
WITH position_reports AS (
  SELECT line_no AS seq, * REPLACE (struct_pack(file_name, vid) AS vid) FROM ($report_ingest)
), files AS (
  SELECT l.file_name, count(*) AS n_lines, min(line_no) FILTER (seq IS NULL) AS first_bad_line_no,
         first_bad_line_no IS NULL AS ok
  FROM report_lines l LEFT JOIN position_reports USING (line_no)
  GROUP BY l.file_name
)
SELECT file_name, if(ok, 'ok', 'failed') AS status, n_lines, first_bad_line_no,
       if(ok, coalesce(f.n, 0), NULL) AS n_fines,
       if(ok, coalesce(a.n, 0), NULL) AS n_accidents,
       if(ok, coalesce(v.n, 0), NULL) AS n_average_speeds
FROM files
LEFT JOIN (SELECT vid.file_name, count(*) AS n FROM ($speed_fines) GROUP BY 1) f
  USING (file_name)
LEFT JOIN (SELECT vid.file_name, count(*) AS n FROM ($accidents) GROUP BY 1) a
  USING (file_name)
LEFT JOIN (SELECT vid.file_name, count(*) AS n FROM ($average_speeds) GROUP BY 1) v
  USING (file_name)
