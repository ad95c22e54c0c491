-- Stops and logged emergencies that match, per window length.
WITH episodes AS (
  $position_runs
), entries AS (
  SELECT DISTINCT * FROM patrol_logs WHERE lower(trim(cause, ' ')) IN ('collision', 'breakdown')
), matches AS (
  SELECT episode_id, n_reports, log_id
  FROM episodes e JOIN entries l ON l.vid = e.vid AND time_s BETWEEN time1 AND time2
), tallies AS (
  SELECT n::INT AS min_reports,
         (SELECT count(*) FROM episodes WHERE n_reports >= n) AS n_stops,
         (SELECT count(DISTINCT episode_id) FROM matches WHERE n_reports >= n) AS n_confirmed,
         (SELECT count(*) FROM entries) AS n_logged,
         (SELECT count(DISTINCT log_id) FROM matches WHERE n_reports >= n) AS n_found
  FROM range(2, 9) AS lengths (n)
)
SELECT *, n_confirmed / nullif(n_stops, 0) AS confirmed_share,
       n_found / nullif(n_logged, 0) AS found_share
FROM tallies
