-- Each stop's nearest standing stop ahead, followed to the end.
WITH RECURSIVE episodes AS (
  $accident_episodes
), parents AS (
  SELECT c.episode_id,
         first(p.episode_id ORDER BY abs(p.pos::BIGINT - c.pos), p.episode_id) AS parent_id
  FROM episodes c
  LEFT JOIN episodes p
    ON p.xway = c.xway AND p.dir = c.dir AND p.vid <> c.vid
   AND p.time1 < c.time1 AND p.time2 >= c.time1
   AND (p.pos::BIGINT - c.pos) * if(c.dir = 0, 1, -1) BETWEEN 1 AND 10560
  GROUP BY ALL
), chains AS (
  SELECT episode_id, parent_id, episode_id AS root_id, 0 AS depth
  FROM parents WHERE parent_id IS NULL
  UNION ALL
  SELECT p.episode_id, p.parent_id, root_id, depth + 1
  FROM parents p JOIN chains ON chains.episode_id = p.parent_id
)
SELECT * FROM chains
