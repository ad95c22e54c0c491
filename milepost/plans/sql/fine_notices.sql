-- Distinct fines with the registration in force.
WITH fines AS (
  SELECT min(seq) AS seq, * EXCLUDE (seq) FROM position_reports WHERE spd > 90 GROUP BY ALL
), standing AS (
  SELECT * FROM vehicle_registrations
  QUALIFY row_number() OVER (PARTITION BY vid, valid_from_s ORDER BY change_id DESC) = 1
)
SELECT seq, time_s, f.vid, xway, seg, spd,
       CASE WHEN change_id IS NULL THEN 'unregistered' WHEN deleted THEN 'deregistered'
            WHEN s.owner_id IS NULL THEN 'no_owner' ELSE 'addressed' END AS status,
       if(status = 'addressed', s.owner_id, NULL) AS owner_id
FROM fines f ASOF LEFT JOIN standing s ON s.vid = f.vid AND time_s >= valid_from_s
