-- Offence days with at least two more in the six days before.
WITH daily AS (
  SELECT vid, floor(time_s / 86400)::INT AS day_no, count(*) AS n, max(spd) AS spd
  FROM position_reports WHERE spd > 90 GROUP BY ALL
)
SELECT d.vid, d.day_no, count(*)::INT AS n_days, sum(w.n)::BIGINT AS n_fines, max(w.spd) AS max_spd
FROM daily d JOIN daily w ON w.vid = d.vid AND w.day_no BETWEEN d.day_no - 6 AND d.day_no
GROUP BY ALL HAVING n_days >= 3
