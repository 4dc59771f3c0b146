-- Encounters among positions at whole minutes.
WITH bridged AS (
    SELECT *, unnest(range(floor(from_s / 60)::BIGINT * 60 + 60, rx_s, 60)) AS at_s
    FROM steps WHERE sog > 0 AND from_sog > 0 AND step_s <= 300 AND NOT jump
), positions AS (
    SELECT mmsi, rx_s AS at_s, lat, lon FROM fixes WHERE sog > 0 AND rx_s % 60 = 0
    UNION ALL
    SELECT mmsi, at_s, from_lat + (at_s - from_s) / step_s * (lat - from_lat),
        (from_lon + (at_s - from_s) / step_s * ((lon - from_lon + 540) % 360 - 180) + 540)
            % 360 - 180
    FROM bridged
)
SELECT floor(at_s / 1800)::BIGINT * 1800 AS batch_start_s, at_s AS minute_s, a.lat, a.lon,
    a.mmsi AS mmsi1, b.mmsi AS mmsi2,
    2 * 6373000 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat))
        * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_m
FROM positions a JOIN positions b USING (at_s)
WHERE a.mmsi < b.mmsi AND distance_m < 100
QUALIFY row_number() OVER (PARTITION BY batch_start_s, mmsi1, mmsi2 ORDER BY minute_s) = 1
