-- The track points around each encounter.
WITH points AS (
    SELECT mmsi, rx_s,
        6370997 * cos(radians(20)) * radians(lon + 160) AS map_x,
        6370997 * cos(radians(20)) * (asinh(tan(radians(lat))) + asinh(tan(radians(80)))) AS map_y
    FROM position_reports WHERE lat <> 0 AND lon <> 0 AND abs(lat) <= 80 AND abs(lon) <= 160
)
SELECT batch_start_s, mmsi1, mmsi2, minute_s,
    count(*) FILTER (rx_s < minute_s) AS n_before,
    count(*) FILTER (rx_s >= minute_s AND rx_s < minute_s + 60) AS n_during,
    count(*) FILTER (rx_s >= minute_s + 60) AS n_after,
    min(map_x) AS min_x, max(map_x) AS max_x, min(map_y) AS min_y, max(map_y) AS max_y
FROM encounters
LEFT JOIN points ON mmsi = mmsi1 AND rx_s >= batch_start_s - 1800 AND rx_s < batch_start_s + 3600
GROUP BY ALL
