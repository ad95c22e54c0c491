-- Reports on a full minute, and the minutes strictly inside short steps.
WITH steps AS (
  $steps
), ticks AS (
  SELECT *, unnest(range(floor(prev.time_s / 60)::BIGINT * 60 + 60, time_s, 60)) AS tick_s
  FROM steps WHERE step_s <= 300 AND on_course
)
SELECT vid, time_s AS tick_s, xway, dir, pos::DOUBLE AS pos, spd::DOUBLE AS spd
FROM steps WHERE time_s % 60 = 0
UNION ALL
SELECT vid, tick_s::INT, xway, dir, prev.pos + step_ft * (tick_s - prev.time_s) / step_s,
       prev.spd + (spd::BIGINT - prev.spd) * (tick_s - prev.time_s) / step_s
FROM ticks
