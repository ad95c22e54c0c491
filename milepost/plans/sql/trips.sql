-- Reports between silences of over 300 s.
WITH steps AS (
  SELECT *, row_number() OVER w AS n, time_s::BIGINT - lag(time_s) OVER w > 300 AS is_break,
         if(NOT is_break AND xway = lag(xway) OVER w, abs(pos::BIGINT - lag(pos) OVER w), 0) AS feet
  FROM position_reports
  WINDOW w AS (PARTITION BY vid ORDER BY time_s, seq)
), trips AS (
  SELECT vid, min(time_s) AS time1, max(time_s) AS time2,
         arg_min(xway, n) AS from_xway, arg_min(seg, n) AS from_seg,
         arg_max(xway, n) AS to_xway, arg_max(seg, n) AS to_seg,
         count(*) AS n_reports, count(*) FILTER (spd > 90) AS n_fines, avg(spd) AS avg_spd,
         sum(feet)::BIGINT AS distance_ft
  FROM (
    SELECT *, count_if(is_break IS TRUE) OVER (PARTITION BY vid ORDER BY n) AS trip_no
    FROM steps
  )
  GROUP BY vid, trip_no
)
SELECT * FROM trips
