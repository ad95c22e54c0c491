-- Steps that lose at least 25 mph at a pace that fits their two speeds, by the place where they end.
WITH plausible AS (
  SELECT *, prev.spd::BIGINT - spd AS drop_mph
  FROM ($steps)
  WHERE step_s <= 31 AND on_course AND spd BETWEEN 0 AND 100 AND prev.spd BETWEEN 0 AND 100
    AND if(dir = 0, step_ft, -step_ft) * 15 / (22 * step_s)
        BETWEEN least(spd, prev.spd)::BIGINT - 10 AND greatest(spd, prev.spd)::BIGINT + 10
)
SELECT xway, dir, seg, count(*) AS n_steps, count(*) FILTER (drop_mph >= 25) AS n_harsh,
       count(DISTINCT vid) FILTER (drop_mph >= 25) AS n_vehicles, max(drop_mph) AS max_drop_mph,
       n_harsh / n_steps AS harsh_share
FROM plausible GROUP BY xway, dir, seg HAVING n_harsh > 0
