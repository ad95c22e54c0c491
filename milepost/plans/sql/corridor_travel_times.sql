-- Durations of complete visits per carriageway and hour of day.
WITH visits AS (
  $average_speeds
), ranked AS (
  SELECT xway, dir, (floor(time1 / 3600)::INT % 24 + 24) % 24 AS hour_of_day,
         time2::BIGINT - time1 AS seconds,
         100 * count(*) OVER (w ORDER BY seconds) // count(*) OVER w AS percent
  FROM visits
  WINDOW w AS (PARTITION BY xway, dir, hour_of_day)
)
SELECT xway, dir, hour_of_day, count(*) AS n_visits, avg(seconds) AS mean_s,
       min(seconds) FILTER (percent >= 50) AS p50_s, min(seconds) FILTER (percent >= 95) AS p95_s
FROM ranked GROUP BY ALL
