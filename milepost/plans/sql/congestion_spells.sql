-- Runs of adjacent congested slots.
WITH slots AS (
  SELECT xway, dir, seg, floor(time_s / 300)::BIGINT AS slot, count(*) AS n, sum(spd) AS spd_sum,
         count(DISTINCT vid) AS vehicles
  FROM position_reports GROUP BY ALL HAVING vehicles >= 3 AND spd_sum < 40 * n
)
SELECT xway, dir, seg, min(slot) * 300 AS from_s, max(slot + 1) * 300 AS to_s,
       sum(n)::BIGINT AS n_reports, sum(spd_sum) / sum(n) AS avg_spd, max(vehicles) AS peak_vehicles
FROM (
  SELECT *, slot - row_number() OVER (PARTITION BY xway, dir, seg ORDER BY slot) AS island
  FROM slots
)
GROUP BY xway, dir, seg, island
