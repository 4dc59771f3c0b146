-- The reports on the track map.
SELECT file, line_no, lat, lon,
    6370997 * cos(radians(20)) * radians(lon + 160) AS map_x,
    6370997 * cos(radians(20)) * (asinh(tan(radians(lat))) + asinh(tan(radians(80)))) AS map_y
FROM position_reports WHERE lat <> 0 AND lon <> 0 AND abs(lat) <= 80 AND abs(lon) <= 160
