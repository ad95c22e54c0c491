-- The valid lines, typed.
WITH checked AS (
  SELECT *, coalesce(len(f) >= 8 AND list_bool_and([
           regexp_full_match(x, '[+-]?[0-9]+') AND try_cast(x AS INT) IS NOT NULL FOR x IN f[1:8]
         ]), false) AS valid
  FROM (SELECT *, string_split(line, ',') AS f FROM report_lines)
), reports AS (
  SELECT line_no AS seq, file_name, try_cast(f[1] AS INT) AS time_s,
         try_cast(f[2] AS BIGINT) AS vid, try_cast(f[3] AS INT) AS spd,
         try_cast(f[4] AS BIGINT) AS xway, try_cast(f[5] AS INT) AS lane,
         try_cast(f[6] AS INT) AS dir, try_cast(f[7] AS INT) AS seg, try_cast(f[8] AS INT) AS pos
  FROM checked WHERE valid
)
SELECT seq AS line_no, file_name, time_s, vid, spd, xway, lane, dir, seg, pos FROM reports
