-- Every departure driven through the 100 segments, one per recursion.
WITH RECURSIVE moving AS (
  SELECT * FROM position_reports WHERE spd > 0 AND dir IN (0, 1) AND seg BETWEEN 0 AND 99
), observed AS (
  SELECT xway, dir, seg, floor(time_s / 900)::BIGINT AS slot,
         ((3600 * count(*) + sum(spd) - 1) // sum(spd))::BIGINT AS seconds
  FROM moving GROUP BY ALL
), usual AS (
  SELECT xway, dir, seg, ((3600 * count(*) + sum(spd) - 1) // sum(spd))::BIGINT AS seconds
  FROM moving GROUP BY ALL
), drive AS (
  SELECT DISTINCT xway, dir, floor(time_s / 3600)::BIGINT * 3600 AS depart_s,
         0::BIGINT AS travel_s, 0 AS n_observed, 0 AS crossed
  FROM moving
  UNION ALL
  SELECT d.xway, d.dir, depart_s, travel_s + coalesce(o.seconds, u.seconds, 60),
         n_observed + (o.seconds IS NOT NULL)::INT, crossed + 1
  FROM (
    SELECT *, if(dir = 0, crossed, 99 - crossed) AS seg,
           floor((depart_s + travel_s) / 900)::BIGINT AS slot
    FROM drive WHERE crossed < 100
  ) d
  LEFT JOIN observed o USING (xway, dir, seg, slot)
  LEFT JOIN usual u USING (xway, dir, seg)
)
SELECT xway, dir, depart_s, travel_s, n_observed FROM drive WHERE crossed = 100
