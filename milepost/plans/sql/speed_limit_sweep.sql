-- Fines per road for the limits 50 to 100.
WITH visits AS (
  $average_speeds
), spot AS (
  SELECT xway, limit_mph, count(*) FILTER (spd > limit_mph) AS n_fines,
         count(DISTINCT vid) FILTER (spd > limit_mph) AS n_vehicles
  FROM (SELECT *, unnest(range(50, 101, 5))::INT AS limit_mph FROM position_reports)
  GROUP BY ALL
)
SELECT *, (
  SELECT count(*) FROM visits v WHERE v.xway = spot.xway AND avg_spd > limit_mph
) AS n_average_fines
FROM spot
