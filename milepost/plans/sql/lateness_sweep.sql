-- The visits that remain when reports further behind than each allowance are dropped.
WITH clocked AS (
  SELECT *, max(time_s::BIGINT) OVER (ORDER BY seq) - time_s AS behind_s
  FROM position_reports WHERE seg BETWEEN 52 AND 56
), breaks AS (
  SELECT *, time_s::BIGINT - lag(time_s) OVER w > 31 AS is_break
  FROM (SELECT *, unnest([0, 31, 120, 600, 3600, 86400]) AS lateness_s FROM clocked)
  WHERE behind_s <= lateness_s
  WINDOW w AS (PARTITION BY lateness_s, vid ORDER BY time_s, seq)
), visits AS (
  SELECT lateness_s, count(*) AS n, count(DISTINCT seg) AS n_segs
  FROM (
    SELECT *, count_if(is_break IS TRUE) OVER w AS visit_no
    FROM breaks
    WINDOW w AS (PARTITION BY lateness_s, vid ORDER BY time_s, seq)
  )
  GROUP BY lateness_s, vid, visit_no
)
SELECT lateness_s, sum(n)::BIGINT AS n_reports, count(*) AS n_visits,
       count(*) FILTER (n_segs = 5) AS n_complete
FROM visits GROUP BY lateness_s
