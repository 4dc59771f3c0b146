-- The close pairs of the raw logs, in both directions.
SELECT a.batch_start_s, minute_s, a.lat, a.lon, a.mmsi AS mmsi1, b.mmsi AS mmsi2,
    b.lat AS lat2, b.lon AS lon2,
    2 * 6373000 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat))
        * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_m
FROM logged_snapshots a JOIN logged_snapshots b USING (minute_s, region)
WHERE distance_m > 0 AND distance_m < 100
