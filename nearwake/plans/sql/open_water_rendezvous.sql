-- Long runs of slow close minutes away from harbours.
WITH gaps AS (
    SELECT *, minute_s - lag(minute_s) OVER (PARTITION BY mmsi1, mmsi2 ORDER BY minute_s) AS gap_s
    FROM close_pairs
    WHERE mmsi1 < mmsi2 AND sog1 < 2 AND sog2 < 2 AND NOT EXISTS (
        FROM harbours WHERE abs(y - floor(100 * lat)) <= 1 AND abs(x - floor(100 * lon)) <= 1
    )
), numbered AS (
    SELECT *,
        count(*) FILTER (gap_s > 300) OVER (PARTITION BY mmsi1, mmsi2 ORDER BY minute_s) AS episode
    FROM gaps
)
SELECT mmsi1, mmsi2, min(minute_s) AS start_s, max(minute_s) AS end_s,
    count(*) AS n_minutes, min(distance_m) AS min_distance_m,
    arg_min(lat, minute_s) AS lat, arg_min(lon, minute_s) AS lon
FROM numbered GROUP BY mmsi1, mmsi2, episode HAVING end_s - start_s >= 600
