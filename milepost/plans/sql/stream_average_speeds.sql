-- Mean speed of the visits that cover the corridor, without late reports.
WITH on_time AS (
  SELECT * FROM position_reports ANTI JOIN ($stream_late_reports) USING (seq)
)
SELECT * FROM (WITH position_reports AS (FROM on_time) FROM ($average_speeds))
