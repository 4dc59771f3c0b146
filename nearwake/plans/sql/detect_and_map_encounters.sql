-- The encounters of the raw logs on the world map, labelled from the first batch with a snapshot.
SELECT row_number() OVER (ORDER BY batch_start_s, mmsi1, mmsi2) AS sample_no,
    (batch_start_s - (SELECT min(batch_start_s) FROM logged_snapshots)) // 60 + 30 AS batch_label,
    minute_s, mmsi1, mmsi2, distance_m,
    6370997 * cos(radians(20)) * radians(lon + 180) AS map_x,
    6370997 * cos(radians(20)) * (asinh(tan(radians(lat))) + asinh(tan(radians(80)))) AS map_y
FROM logged_encounters QUALIFY abs(lat) <= 80
