-- The addressed fines of each keeper.
SELECT owner_id, count(*) AS n_fines, count(DISTINCT vid) AS n_vehicles, max(spd) AS max_spd,
       min(time_s) AS first_fine_s, max(time_s) AS last_fine_s
FROM ($fine_notices) WHERE status = 'addressed' GROUP BY owner_id
