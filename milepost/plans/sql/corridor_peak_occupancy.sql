-- Stays in the corridor, counted second by second.
WITH breaks AS (
  SELECT *, time_s::BIGINT - lag(time_s) OVER w > 31 AS is_break
  FROM position_reports WHERE seg BETWEEN 52 AND 56
  WINDOW w AS (PARTITION BY vid, xway, dir ORDER BY time_s, seq)
), visits AS (
  SELECT vid, xway, dir, min(time_s) AS time1, max(time_s) AS time2,
         avg(spd) AS avg_spd, count(DISTINCT seg) AS n_segs
  FROM (
    SELECT *, count_if(is_break IS TRUE) OVER w AS visit_no
    FROM breaks
    WINDOW w AS (PARTITION BY vid, xway, dir ORDER BY time_s, seq)
  )
  GROUP BY vid, xway, dir, visit_no
), occupancy AS (
  SELECT xway, dir, t, count(*) AS inside, count(*) FILTER (t = time1) AS entered
  FROM (SELECT *, unnest(generate_series(time1, time2)) AS t FROM visits)
  GROUP BY ALL
)
SELECT xway, dir, sum(entered)::BIGINT AS n_stays, max(inside) AS peak_vehicles,
       first(t ORDER BY inside DESC, t)::INT AS peak_time_s, count(*) AS occupied_s
FROM occupancy GROUP BY ALL
