-- Mean speed of the visits that cover the corridor.
SELECT time1, time2, vid, xway, dir, avg_spd FROM ($corridor_visits) WHERE complete
