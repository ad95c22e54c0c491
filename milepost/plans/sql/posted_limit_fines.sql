-- Reports above the sign in force.
WITH signs AS (
  SELECT * FROM speed_limits
  QUALIFY limit_id = max(limit_id) OVER (PARTITION BY xway, dir, seg, valid_from_s)
), limited AS (
  SELECT seq, time_s, vid, r.xway, r.seg, r.dir, spd, limit_id, coalesce(limit_mph, 90) AS limit_mph
  FROM position_reports r
  ASOF LEFT JOIN signs s
    ON s.xway = r.xway AND s.dir = r.dir AND s.seg = r.seg AND time_s >= valid_from_s
)
SELECT *, spd::BIGINT - limit_mph AS excess FROM limited WHERE spd > limit_mph
