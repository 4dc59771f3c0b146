-- The map points on every tenth line.
SELECT sample_no, file, line_no, mmsi, rx_s,
    6370997 * cos(radians(20)) * radians(lon + 180) AS map_x,
    6370997 * cos(radians(20)) * (asinh(tan(radians(lat))) + asinh(tan(radians(80)))) AS map_y
FROM messages JOIN tenth_lines USING (file, line_no)
WHERE lat <> 0 AND lon <> 0 AND abs(lat) <= 80 AND abs(lon) <= 180
