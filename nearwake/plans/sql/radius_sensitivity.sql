-- Matches, encounters and vessels at each radius.
SELECT radius_m, count(mmsi1) // 2 AS n_matches,
    count(DISTINCT (batch_start_s, mmsi1, mmsi2)) FILTER (mmsi1 IS NOT NULL) AS n_encounters,
    count(DISTINCT mmsi1) AS n_vessels
FROM (VALUES (25), (50), (100), (200), (500)) AS radii(radius_m)
LEFT JOIN snapshot_pairs ON region1 = region2 AND distance_m > 0 AND distance_m < radius_m
GROUP BY radius_m
