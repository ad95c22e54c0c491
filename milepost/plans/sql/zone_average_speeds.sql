-- Mean speed of the visits that cover a zone.
WITH in_zone AS (
  SELECT z.zone_id, r.*
  FROM position_reports r
  JOIN control_zones z ON seg BETWEEN first_seg AND last_seg AND coalesce(z.xway, r.xway) = r.xway
), breaks AS (
  SELECT *, time_s::BIGINT - lag(time_s) OVER w > 31 AS is_break
  FROM in_zone
  WINDOW w AS (PARTITION BY zone_id, vid ORDER BY time_s, seq)
), visits AS (
  SELECT zone_id, vid, min(time_s) AS time1, max(time_s) AS time2,
         arg_max(xway, seq) AS xway, arg_max(dir, seq) AS dir,
         avg(spd) AS avg_spd, count(DISTINCT seg) AS n_segs
  FROM (
    SELECT *, count_if(is_break IS TRUE) OVER w AS visit_no
    FROM breaks
    WINDOW w AS (PARTITION BY zone_id, vid ORDER BY time_s, seq)
  )
  GROUP BY zone_id, vid, visit_no
)
SELECT zone_id, vid, time1, time2, v.xway, dir, avg_spd, avg_spd > limit_mph AS over_limit
FROM visits v JOIN control_zones USING (zone_id)
WHERE n_segs = last_seg::BIGINT - first_seg + 1
