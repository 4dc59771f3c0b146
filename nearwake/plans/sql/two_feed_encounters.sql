-- The encounters of both feeds together, and which feed has each alone.
WITH pool AS (
    SELECT 1 AS feed, file, line_no, batch_start_s, minute_s, mmsi, lat, lon, region, usable
    FROM logged_reports
    UNION ALL
    SELECT 2, file, line_no, batch_start_s, minute_s, mmsi, lat, lon, region, usable FROM reports
), chosen AS (
    SELECT * FROM pool WHERE usable
    QUALIFY row_number() OVER (PARTITION BY minute_s, mmsi ORDER BY feed, file, line_no) = 1
), near AS (
    SELECT a.batch_start_s, minute_s, a.lat, a.lon, a.mmsi AS mmsi1, b.mmsi AS mmsi2,
        b.lat AS lat2, b.lon AS lon2,
        2 * 6373000 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat))
            * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_m
    FROM chosen a JOIN chosen b USING (minute_s, region)
    WHERE distance_m > 0 AND distance_m < 100
)
SELECT batch_start_s, p.minute_s, p.lat, p.lon, mmsi1, mmsi2, p.distance_m,
    l.minute_s IS NOT NULL AS in_logs, r.minute_s IS NOT NULL AS in_reports
FROM near p
LEFT JOIN logged_encounters l USING (batch_start_s, mmsi1, mmsi2)
LEFT JOIN encounters r USING (batch_start_s, mmsi1, mmsi2)
QUALIFY row_number() OVER (PARTITION BY batch_start_s, mmsi1, mmsi2 ORDER BY p.minute_s) = 1
