-- The least row of each batch and ordered pair, with a verdict.
SELECT batch_start_s, minute_s, lat, lon, mmsi1, mmsi2, distance_m, count(*) OVER pair AS n_rows,
    CASE
        WHEN mmsi1 = mmsi2 THEN 'self_pair'
        WHEN (abs(lat) < 90 AND abs(lon) < 180 AND lat <> 0 AND lon <> 0) IS NOT TRUE
            THEN 'bad_position'
        WHEN (distance_m > 0 AND distance_m < 100) IS NOT TRUE THEN 'bad_distance'
        WHEN minute_s - batch_start_s NOT BETWEEN 0 AND 1799 THEN 'outside_batch'
        WHEN NOT EXISTS (
            FROM saved_encounters m
            WHERE m.batch_start_s = e.batch_start_s AND m.mmsi1 = e.mmsi2 AND m.mmsi2 = e.mmsi1
        ) THEN 'no_mirror'
        ELSE 'ok'
    END AS verdict
FROM saved_encounters e
WINDOW pair AS (PARTITION BY batch_start_s, mmsi1, mmsi2)
QUALIFY row_number() OVER (
    pair ORDER BY minute_s, distance_m NULLS LAST, lat NULLS LAST, lon NULLS LAST
) = 1
