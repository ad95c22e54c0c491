-- Reports, fines and vehicles at four levels.
SELECT CASE grouping(xway, dir, seg)
         WHEN 0 THEN 'segment' WHEN 1 THEN 'direction' WHEN 3 THEN 'road' ELSE 'all'
       END AS grain,
       xway, dir, seg, count(*) AS n_reports, count(*) FILTER (spd > 90) AS n_fines,
       n_fines / n_reports AS fine_share, count(DISTINCT vid) AS n_vehicles,
       count(DISTINCT vid) FILTER (spd > 90) AS n_fined_vehicles
FROM position_reports GROUP BY ROLLUP (xway, dir, seg) HAVING n_reports > 0
