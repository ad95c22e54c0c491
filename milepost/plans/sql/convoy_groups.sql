-- Vehicles with all others that they reach through the day's links.
WITH RECURSIVE entries AS (
  SELECT floor(time_s / 86400)::INT AS day_no, vid, xway, dir, seg, min(time_s)::BIGINT AS entry_s
  FROM position_reports GROUP BY ALL
), links AS (
  SELECT day_no, a.vid AS a, b.vid AS b
  FROM entries a JOIN entries b USING (day_no, xway, dir, seg)
  WHERE a.vid <> b.vid AND abs(a.entry_s - b.entry_s) <= 5
  GROUP BY ALL HAVING count(*) >= 10
), reach AS (
  SELECT day_no, a, b FROM links
  UNION
  SELECT r.day_no, r.a, l.b FROM reach r JOIN links l ON l.day_no = r.day_no AND l.a = r.b
)
SELECT day_no, a AS vid, min(b) AS convoy_id, count(*) AS convoy_size, count(links.b) AS n_partners
FROM reach LEFT JOIN links USING (day_no, a, b) GROUP BY ALL
