-- Reports above the speed limit.
SELECT time_s, vid, xway, seg, dir, spd FROM position_reports WHERE spd > 90
