-- Corridor reports over 31 s behind an earlier arrival.
WITH clocked AS (
  SELECT *, max(time_s) OVER earlier AS clock_s, clock_s::BIGINT - time_s AS behind_s
  FROM position_reports WHERE seg BETWEEN 52 AND 56
  WINDOW earlier AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT seq, vid, time_s, seg, clock_s, behind_s FROM clocked WHERE behind_s > 31
