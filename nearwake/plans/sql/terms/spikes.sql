-- Fixes that are a jump from both neighbours, which are none from each other.
SELECT mmsi, a.rx_s, a.lat, a.lon, a.step_m AS in_m, b.step_m AS out_m
FROM steps a JOIN steps b USING (mmsi)
WHERE b.from_s = a.rx_s AND a.jump AND b.jump
    AND 2 * 6373000 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.from_lat) / 2), 2)
        + cos(radians(a.from_lat)) * cos(radians(b.lat))
        * pow(sin(radians(b.lon - a.from_lon) / 2), 2)))) <= 1000 + 100 * (b.rx_s - a.from_s)
