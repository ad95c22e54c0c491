-- Reported against implied speed per vehicle.
WITH steps AS (
  $steps
)
SELECT vid, count(*) AS n_steps,
       count(*) FILTER (
         abs(step_ft) * 15 > (greatest(spd, prev.spd)::BIGINT + 10) * 22 * step_s
       ) AS n_low,
       avg(prev.spd) AS reported_spd, avg(abs(step_ft) / step_s * 3600 / 5280) AS implied_spd,
       n_low > n_steps / 2 AS suspect
FROM steps WHERE step_s <= 31 AND on_course AND step_ft <> 0 GROUP BY vid
