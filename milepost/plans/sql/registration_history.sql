-- Periods between the standing changes of each vehicle.
WITH standing AS (
  SELECT * FROM vehicle_registrations
  QUALIFY row_number() OVER (PARTITION BY vid, valid_from_s ORDER BY change_id DESC) = 1
)
SELECT vid, valid_from_s,
       lead(valid_from_s) OVER (PARTITION BY vid ORDER BY valid_from_s) AS valid_to_s,
       change_id, owner_id, nullif(lower(trim(vehicle_class, ' ')), '') AS vehicle_class
FROM standing QUALIFY NOT deleted
