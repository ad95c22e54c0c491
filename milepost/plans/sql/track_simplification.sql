-- The ends of all spans that splitting at the worst point produces.
WITH RECURSIVE steps AS (
  $steps
), points AS (
  SELECT vid, time_s, xway, dir, pos,
         max(if(step_s <= 300 AND on_course, NULL, time_s)) OVER w AS track_start_s
  FROM steps
  WINDOW w AS (PARTITION BY vid ORDER BY time_s)
), spans AS (
  SELECT vid, track_start_s, min({t: time_s::HUGEINT, p: pos::HUGEINT}) AS a,
         max({t: time_s::HUGEINT, p: pos::HUGEINT}) AS b
  FROM points GROUP BY ALL
  UNION ALL
  SELECT vid, track_start_s, unnest([a, worst]), unnest([worst, b])
  FROM (
    SELECT vid, track_start_s, a, b, {t: time_s::HUGEINT, p: pos::HUGEINT} AS worst,
           abs((pos - a.p) * (b.t - a.t) - (b.p - a.p) * (time_s - a.t)) AS miss
    FROM spans JOIN points USING (vid, track_start_s)
    WHERE time_s BETWEEN a.t AND b.t AND miss > 264 * (b.t - a.t)
    QUALIFY row_number() OVER (PARTITION BY vid, a.t ORDER BY miss DESC, time_s) = 1
  )
)
SELECT * FROM points
SEMI JOIN (SELECT vid, unnest([a.t, b.t]) AS time_s FROM spans) USING (vid, time_s)
