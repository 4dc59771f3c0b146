-- The episodes of watched vessels in the raw logs.
WITH gaps AS (
    SELECT *, minute_s - lag(minute_s) OVER (PARTITION BY mmsi1, mmsi2 ORDER BY minute_s) AS gap_s
    FROM logged_pairs JOIN watched ON mmsi = mmsi1
), numbered AS (
    SELECT *,
        count(*) FILTER (gap_s > 300) OVER (PARTITION BY mmsi1, mmsi2 ORDER BY minute_s) AS episode
    FROM gaps
)
SELECT mmsi, mmsi2 AS other_mmsi, min(minute_s) AS start_s, max(minute_s) AS end_s,
    count(*) AS n_minutes, min(distance_m) AS min_distance_m, request_id
FROM numbered GROUP BY mmsi, mmsi2, episode, request_id
