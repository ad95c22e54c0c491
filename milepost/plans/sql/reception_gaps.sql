-- Steps and gaps by the place where they begin.
WITH steps AS (
  $steps
)
SELECT prev.xway, prev.dir, prev.seg, count(*) AS n_steps, count(*) FILTER (step_s > 31) AS n_gaps,
       n_gaps / n_steps AS gap_share, (max(step_s) FILTER (step_s > 31))::INT AS longest_gap_s
FROM steps WHERE step_s <= 300 GROUP BY 1, 2, 3
