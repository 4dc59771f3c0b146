-- The saved rows without nulls, labelled from the first batch.
SELECT (batch_start_s - min(batch_start_s) OVER ()) // 60 + 30 AS batch_label,
    minute_s, lat, lon, mmsi1, mmsi2, distance_m
FROM saved_encounters
QUALIFY lat IS NOT NULL AND lon IS NOT NULL AND distance_m IS NOT NULL
