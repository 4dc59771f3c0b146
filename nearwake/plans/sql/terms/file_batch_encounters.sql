-- The encounters within every 30 log files.
WITH chosen AS (
    SELECT * FROM logged_reports JOIN file_labels USING (file) WHERE usable
    QUALIFY row_number() OVER (PARTITION BY batch_label, minute_s, mmsi ORDER BY file, line_no) = 1
), near AS (
    SELECT batch_label, a.batch_start_s, minute_s, a.lat, a.lon, a.mmsi AS mmsi1, b.mmsi AS mmsi2,
        b.lat AS lat2, b.lon AS lon2,
        2 * 6373000 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat))
            * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_m
    FROM chosen a JOIN chosen b USING (batch_label, minute_s, region)
    WHERE distance_m > 0 AND distance_m < 100
)
SELECT batch_label, minute_s, lat, lon, mmsi1, mmsi2, distance_m FROM near
QUALIFY row_number() OVER (PARTITION BY batch_label, mmsi1, mmsi2 ORDER BY minute_s) = 1
