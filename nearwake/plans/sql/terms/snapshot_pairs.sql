-- All two snapshots of a minute that are under a nautical mile apart, in both directions.
SELECT a.batch_start_s, minute_s, a.lat, a.lon, a.mmsi AS mmsi1, b.mmsi AS mmsi2,
    b.lat AS lat2, b.lon AS lon2, a.region AS region1, b.region AS region2,
    a.sog AS sog1, b.sog AS sog2, a.cog AS cog1, b.cog AS cog2,
    2 * 6373000 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat))
        * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_m
FROM snapshots a JOIN snapshots b USING (minute_s)
WHERE a.mmsi <> b.mmsi AND distance_m < 1852
