-- Each pair's runs of close minutes.
WITH gaps AS (
    SELECT *, minute_s - lag(minute_s) OVER (PARTITION BY mmsi1, mmsi2 ORDER BY minute_s) AS gap_s
    FROM close_pairs WHERE mmsi1 < mmsi2
), numbered AS (
    SELECT *,
        count(*) FILTER (gap_s > 300) OVER (PARTITION BY mmsi1, mmsi2 ORDER BY minute_s) AS episode
    FROM gaps
)
SELECT mmsi1, mmsi2, min(minute_s) AS start_s, max(minute_s) AS end_s,
    count(*) AS n_minutes, min(distance_m) AS min_distance_m, avg(distance_m) AS mean_distance_m,
    arg_min(lat, minute_s) AS lat, arg_min(lon, minute_s) AS lon
FROM numbered GROUP BY mmsi1, mmsi2, episode
