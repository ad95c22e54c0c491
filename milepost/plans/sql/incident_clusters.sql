-- Stops with the least stop that they can reach through overlaps.
WITH RECURSIVE episodes AS (
  $accident_episodes
), links AS (
  SELECT a.episode_id AS a, b.episode_id AS b
  FROM episodes a JOIN episodes b USING (xway, dir)
  WHERE abs(a.pos::BIGINT - b.pos) <= 5280 AND a.time1 <= b.time2 AND b.time1 <= a.time2
), reach AS (
  SELECT a, b FROM links
  UNION
  SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b
)
SELECT episode_id, vid, incident_id, count(*) OVER w AS n_episodes,
       min(time1) OVER w AS from_s, max(time2) OVER w AS to_s
FROM episodes JOIN (SELECT a, min(b) AS incident_id FROM reach GROUP BY a) ON a = episode_id
WINDOW w AS (PARTITION BY incident_id)
