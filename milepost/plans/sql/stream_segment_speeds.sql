-- Traffic per segment in 300 s windows that start every minute.
SELECT xway, dir, seg, from_s, count(*) AS n_reports, count(*) FILTER (spd > 90) AS n_fines,
       avg(spd) AS avg_spd, min(spd) AS min_spd
FROM (
  SELECT *, (floor(time_s / 60)::BIGINT - unnest(range(5))) * 60 AS from_s FROM position_reports
)
GROUP BY ALL
