-- Every fifth saved row of the latest day on the world map.
SELECT sample_no, batch_start_s, mmsi1, mmsi2,
    6370997 * cos(radians(20)) * radians(lon + 180) AS map_x,
    6370997 * cos(radians(20)) * (asinh(tan(radians(lat))) + asinh(tan(radians(80)))) AS map_y
FROM (
    SELECT *, row_number() OVER (
        ORDER BY batch_start_s, mmsi1, mmsi2, minute_s, lat NULLS LAST, lon NULLS LAST
    ) AS sample_no
    FROM saved_encounters
    WHERE batch_start_s > (SELECT max(batch_start_s) - 86400 FROM saved_encounters)
)
WHERE sample_no % 5 = 0 AND lat <> 0 AND lon <> 0 AND abs(lat) <= 80 AND abs(lon) <= 180
