-- Stops, vehicles and fines per segment.
WITH episodes AS (
  $accident_episodes
), stops AS (
  SELECT xway, dir, seg, count(*) AS n_episodes, sum(time2::BIGINT - time1)::BIGINT AS stopped_s
  FROM episodes GROUP BY ALL
), traffic AS (
  SELECT xway, dir, seg, count(DISTINCT vid) AS n_vehicles, count(*) FILTER (spd > 90) AS n_fines
  FROM position_reports GROUP BY ALL
)
SELECT *, 1000 * n_episodes / n_vehicles AS per_1000_vehicles,
       (rank() OVER (PARTITION BY xway ORDER BY n_episodes DESC))::INT AS rank_no
FROM stops JOIN traffic USING (xway, dir, seg)
