-- The vehicle's reports in the 300 s before each stop.
WITH episodes AS (
  $accident_episodes
)
SELECT episode_id, e.vid, time1, count(seq) AS n_reports, count(*) FILTER (spd > 90) AS n_fines,
       max(spd) AS max_spd, last(spd ORDER BY time_s, seq) AS last_spd
FROM episodes e
LEFT JOIN position_reports r ON r.vid = e.vid AND time1::BIGINT - time_s BETWEEN 1 AND 300
GROUP BY ALL
