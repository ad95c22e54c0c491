-- The ten most-fined vehicles per day and road.
WITH daily AS (
  SELECT floor(time_s / 86400)::INT AS day_no, xway, vid, count(*) AS n_fines, max(spd) AS max_spd
  FROM position_reports WHERE spd > 90 GROUP BY ALL
)
SELECT day_no, xway, (row_number() OVER w)::INT AS rank_no, vid, n_fines, max_spd
FROM daily
WINDOW w AS (PARTITION BY day_no, xway ORDER BY n_fines DESC, max_spd DESC, vid)
QUALIFY rank_no <= 10
