-- Each file's faults, its copies of earlier lines in any file, and the times that it covers.
WITH valid AS (
  SELECT line_no, time_s,
         line_no > min(line_no) OVER (PARTITION BY time_s, vid, spd, xway, lane, dir, seg, pos)
           AS resent
  FROM ($report_ingest)
)
SELECT l.file_name, count(*) AS n_lines,
       count(*) FILTER (reason = 'short') AS n_short,
       count(*) FILTER (reason = 'not_integer') AS n_not_integer,
       count(*) FILTER (reason = 'out_of_range') AS n_out_of_range,
       count(*) FILTER (resent) AS n_resent,
       min(time_s) AS first_time_s, max(time_s) AS last_time_s
FROM report_lines l
LEFT JOIN valid USING (line_no)
LEFT JOIN ($report_rejects) USING (line_no)
GROUP BY l.file_name
