-- The encounters with and without late reports, compared.
WITH in_time AS (
    SELECT * FROM reports JOIN high_water USING (file)
    WHERE (high_water_s - rx_s > 120) IS NOT TRUE
), chosen AS (
    SELECT * FROM in_time WHERE usable
    QUALIFY row_number() OVER (PARTITION BY minute_s, mmsi ORDER BY file, line_no) = 1
), earlier AS (
    SELECT a.batch_start_s, minute_s, a.lat, a.lon, a.mmsi AS mmsi1, b.mmsi AS mmsi2,
        b.lat AS lat2, b.lon AS lon2,
        2 * 6373000 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat))
            * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_m
    FROM chosen a JOIN chosen b USING (minute_s, region)
    WHERE distance_m > 0 AND distance_m < 100
    QUALIFY row_number() OVER (PARTITION BY a.batch_start_s, a.mmsi, b.mmsi ORDER BY minute_s) = 1
)
SELECT batch_start_s, coalesce(n.minute_s, o.minute_s) AS minute_s, coalesce(n.lat, o.lat) AS lat,
    coalesce(n.lon, o.lon) AS lon, mmsi1, mmsi2, coalesce(n.distance_m, o.distance_m) AS distance_m,
    CASE
        WHEN o.minute_s IS NULL THEN 'inserted'
        WHEN n.minute_s IS NULL THEN 'deleted'
        WHEN (o.minute_s, o.lat, o.lon, o.lat2, o.lon2) = (n.minute_s, n.lat, n.lon, n.lat2, n.lon2)
            THEN 'unchanged'
        ELSE 'updated'
    END AS outcome
FROM earlier o FULL JOIN encounters n USING (batch_start_s, mmsi1, mmsi2)
