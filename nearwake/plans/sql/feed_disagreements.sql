-- A vessel's snapshots of one minute in both feeds, where they lie a jump apart.
SELECT minute_s, mmsi, a.lat AS lat1, a.lon AS lon1, b.lat AS lat2, b.lon AS lon2,
    2 * 6373000 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat))
        * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_m
FROM logged_snapshots a JOIN snapshots b USING (minute_s, mmsi)
WHERE distance_m > 1000 + 100 * 60
