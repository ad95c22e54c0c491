-- Entries into segments that were slow in the five minutes before, with running balances.
WITH timed AS (
  SELECT *, floor(time_s / 60)::BIGINT AS minute FROM position_reports
), entries AS (
  SELECT * FROM timed
  WINDOW w AS (PARTITION BY vid ORDER BY time_s, seq)
  QUALIFY (lag(xway) OVER w = xway AND lag(dir) OVER w = dir AND lag(seg) OVER w = seg
           AND time_s::BIGINT - lag(time_s) OVER w <= 300) IS NOT TRUE
), traffic AS (
  SELECT xway, dir, seg, later AS minute, count(DISTINCT vid) AS n_vehicles, avg(spd) AS avg_spd
  FROM (SELECT *, unnest(range(minute + 1, minute + 6)) AS later FROM timed)
  GROUP BY xway, dir, seg, later
)
SELECT seq, vid, time_s, xway, dir, seg, n_vehicles, avg_spd,
       (sum(n_vehicles) OVER (PARTITION BY vid ORDER BY time_s, seq))::BIGINT AS balance_cents
FROM entries JOIN traffic USING (xway, dir, seg, minute)
WHERE n_vehicles >= 3 AND avg_spd < 40
