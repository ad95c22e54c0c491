-- Slots far from their place's median. The discrete median is the lower middle value.
WITH slots AS (
  SELECT xway, dir, seg, floor(time_s / 300)::BIGINT * 300 AS from_s, count(*) AS n_reports,
         quantile_disc(spd, 0.5) AS slot_spd
  FROM position_reports GROUP BY ALL
), deviations AS (
  SELECT *, quantile_disc(slot_spd, 0.5) OVER (PARTITION BY xway, dir, seg) AS usual_spd,
         abs(slot_spd::BIGINT - usual_spd) AS deviation
  FROM slots
)
SELECT * EXCLUDE (deviation),
       quantile_disc(deviation, 0.5) OVER (PARTITION BY xway, dir, seg) AS spread
FROM deviations QUALIFY deviation > 10 AND deviation > 5 * spread
