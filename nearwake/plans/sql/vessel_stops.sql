-- Runs of slow fixes that last ten minutes.
WITH numbered AS (
    SELECT *,
        count(*) FILTER (from_sog >= 0.5 OR step_s > 900 OR jump)
            OVER (PARTITION BY mmsi ORDER BY rx_s) AS stop_no
    FROM steps WHERE sog < 0.5
), anchored AS (
    SELECT *, first(lat) OVER stop AS lat0, first(lon) OVER stop AS lon0
    FROM numbered WINDOW stop AS (PARTITION BY mmsi, stop_no ORDER BY rx_s)
)
SELECT mmsi, min(rx_s) AS start_s, max(rx_s) AS end_s, count(*) AS n_fixes,
    min(lat0) AS lat, min(lon0) AS lon,
    max(2 * 6373000 * asin(sqrt(least(1, pow(sin(radians(lat - lat0) / 2), 2)
        + cos(radians(lat0)) * cos(radians(lat))
        * pow(sin(radians(lon - lon0) / 2), 2))))) AS radius_m
FROM anchored GROUP BY mmsi, stop_no HAVING end_s - start_s >= 600
