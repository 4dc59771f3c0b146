-- The records of one day on the world map.
SELECT file, line_no, batch_label, mmsi1, mmsi2, lat, lon,
    6370997 * cos(radians(20)) * radians(lon + 180) AS map_x,
    6370997 * cos(radians(20)) * (asinh(tan(radians(lat))) + asinh(tan(radians(80)))) AS map_y
FROM records
WHERE label[1] <> '0' AND batch_label <= 1440 AND batch_label % 30 = 0
    AND lat <> 0 AND lon <> 0 AND abs(lat) <= 80 AND abs(lon) <= 180
