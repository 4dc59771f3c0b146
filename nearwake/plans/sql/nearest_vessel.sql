-- Each snapshot's neighbours within a mile.
SELECT s.minute_s, mmsi, count(mmsi2) AS n_neighbours,
    first(mmsi2 ORDER BY round(distance_m, 3), mmsi2) AS nearest_mmsi,
    first(distance_m ORDER BY round(distance_m, 3), mmsi2) AS distance_m
FROM snapshots s LEFT JOIN snapshot_pairs p ON p.minute_s = s.minute_s AND mmsi1 = mmsi
GROUP BY s.minute_s, mmsi
