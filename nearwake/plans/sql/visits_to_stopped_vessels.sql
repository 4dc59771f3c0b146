-- Runs of minutes in which a moving vessel is close to a still one.
WITH positions AS (
    SELECT * FROM fixes
    QUALIFY row_number() OVER (PARTITION BY minute_s, mmsi ORDER BY sog <= 0, rx_s) = 1
), near AS (
    SELECT minute_s, a.mmsi, b.mmsi AS visitor_mmsi, a.lat, a.lon,
        2 * 6373000 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat))
            * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_m
    FROM positions a JOIN positions b USING (minute_s)
    WHERE a.sog <= 0 AND b.sog > 0 AND distance_m > 0 AND distance_m < 100
), gaps AS (
    SELECT *,
        minute_s - lag(minute_s) OVER (PARTITION BY mmsi, visitor_mmsi ORDER BY minute_s) AS gap_s,
        EXISTS (
            FROM harbours WHERE abs(y - floor(100 * lat)) <= 1 AND abs(x - floor(100 * lon)) <= 1
        ) AS near_harbour
    FROM near
), numbered AS (
    SELECT *, count(*) FILTER (gap_s > 300)
        OVER (PARTITION BY mmsi, visitor_mmsi ORDER BY minute_s) AS episode
    FROM gaps
)
SELECT mmsi, visitor_mmsi, min(minute_s) AS start_s, max(minute_s) AS end_s,
    count(*) AS n_minutes, min(distance_m) AS min_distance_m,
    arg_min(lat, minute_s) AS lat, arg_min(lon, minute_s) AS lon,
    arg_min(near_harbour, minute_s) AS near_harbour
FROM numbered GROUP BY mmsi, visitor_mmsi, episode
