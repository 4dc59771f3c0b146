-- Tracks cut at long steps and jumps.
SELECT mmsi, segment_no, min(rx_s) AS start_s, max(rx_s) AS end_s,
    arg_min(lat, rx_s) AS start_lat, arg_min(lon, rx_s) AS start_lon,
    arg_max(lat, rx_s) AS end_lat, arg_max(lon, rx_s) AS end_lon,
    count(*) AS n_fixes, sum(if(opens, 0, step_m)) AS length_m
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY mmsi ORDER BY rx_s) AS segment_no
    FROM (SELECT *, coalesce(step_s > 600 OR jump, true) AS opens FROM steps)
)
GROUP BY ALL
