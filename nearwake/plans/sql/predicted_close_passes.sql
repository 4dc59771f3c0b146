-- Pairs whose closest point of approach is near and soon.
WITH relative_motion AS (
    SELECT *,
        6373000 * radians(lat2 - lat) AS y,
        6373000 * radians(lon2 - lon - 360 * round((lon2 - lon) / 360))
            * cos(radians((lat + lat2) / 2)) AS x,
        (sog2 * cos(radians(cog2)) - sog1 * cos(radians(cog1))) * 1852 / 3600 AS vy,
        (sog2 * sin(radians(cog2)) - sog1 * sin(radians(cog1))) * 1852 / 3600 AS vx
    FROM snapshot_pairs
    WHERE mmsi1 < mmsi2 AND distance_m >= 100 AND sog1 < 102.3 AND sog2 < 102.3
        AND cog1 >= 0 AND cog1 < 360 AND cog2 >= 0 AND cog2 < 360
)
SELECT minute_s, mmsi1, mmsi2, distance_m,
    -(x * vx + y * vy) / nullif(vx * vx + vy * vy, 0) AS tcpa_s,
    sqrt(pow(x + vx * tcpa_s, 2) + pow(y + vy * tcpa_s, 2)) AS cpa_m
FROM relative_motion WHERE tcpa_s > 0 AND tcpa_s <= 600 AND cpa_m < 100
