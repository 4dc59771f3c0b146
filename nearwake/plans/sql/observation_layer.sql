-- Every message on the world map.
SELECT file, line_no, msg_type, mmsi, lat, lon,
    6370997 * cos(radians(20)) * radians(lon + 180) AS map_x,
    6370997 * cos(radians(20)) * (asinh(tan(radians(lat))) + asinh(tan(radians(80)))) AS map_y
FROM messages WHERE lat <> 0 AND lon <> 0 AND abs(lat) <= 80 AND abs(lon) <= 180
