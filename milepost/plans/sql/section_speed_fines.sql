-- Complete passages whose distance over time is above the limit.
WITH breaks AS (
  SELECT *, time_s::BIGINT - lag(time_s) OVER w > 31 AS is_break
  FROM position_reports WHERE seg BETWEEN 52 AND 56 AND seg = floor(pos / 5280)
  WINDOW w AS (PARTITION BY vid, xway, dir ORDER BY time_s, seq)
), passages AS (
  SELECT min(time_s) AS time1, max(time_s) AS time2, vid, xway, dir,
         abs(last(pos::BIGINT ORDER BY time_s, seq) - first(pos ORDER BY time_s, seq))
           AS distance_ft,
         avg(spd) AS avg_spd, max(spd) AS max_spd
  FROM (
    SELECT *, count_if(is_break IS TRUE) OVER w AS visit_no
    FROM breaks
    WINDOW w AS (PARTITION BY vid, xway, dir ORDER BY time_s, seq)
  )
  GROUP BY vid, xway, dir, visit_no HAVING count(DISTINCT seg) = 5
)
SELECT time1, time2, vid, xway, dir, distance_ft,
       distance_ft / (time2::BIGINT - time1) * 15 / 22 AS section_spd, avg_spd,
       max_spd <= 90 AS escaped_spot_fines
FROM passages WHERE time2 > time1 AND distance_ft * 15 > 90 * 22 * (time2::BIGINT - time1)
