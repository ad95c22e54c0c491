-- Stops of different vehicles that share a spot and a second.
WITH episodes AS (
  $accident_episodes
)
SELECT a.episode_id AS episode_a, b.episode_id AS episode_b, a.vid AS vid_a, b.vid AS vid_b,
       xway, dir, pos, greatest(a.time1, b.time1) AS from_s, least(a.time2, b.time2) AS to_s
FROM episodes a JOIN episodes b USING (xway, dir, pos)
WHERE a.episode_id < b.episode_id AND a.vid <> b.vid AND from_s <= to_s
