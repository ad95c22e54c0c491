-- Trips by their first and last place.
WITH trips AS (
  $trips
)
SELECT from_xway, from_seg, to_xway, to_seg, count(*) AS n_trips, count(DISTINCT vid) AS n_vehicles,
       median(time2::DOUBLE - time1) AS median_s
FROM trips GROUP BY ALL
