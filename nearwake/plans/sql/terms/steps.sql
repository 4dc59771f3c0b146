-- Each fix with the step from its vessel's previous fix.
SELECT *,
    rx_s - from_s AS step_s,
    if(from_s IS NULL, NULL,
        2 * 6373000 * asin(sqrt(least(1, pow(sin(radians(lat - from_lat) / 2), 2)
            + cos(radians(from_lat)) * cos(radians(lat))
            * pow(sin(radians(lon - from_lon) / 2), 2))))) AS step_m,
    step_m > 1000 + 100 * step_s AS jump
FROM (
    SELECT *, lag(rx_s) OVER track AS from_s, lag(lat) OVER track AS from_lat,
        lag(lon) OVER track AS from_lon, lag(sog) OVER track AS from_sog,
        lag(region) OVER track AS from_region
    FROM fixes WINDOW track AS (PARTITION BY mmsi ORDER BY rx_s)
)
