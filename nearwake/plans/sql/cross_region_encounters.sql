-- Encounters without the same-region rule.
SELECT batch_start_s, minute_s, lat, lon, mmsi1, mmsi2, distance_m, region1, region2,
    bool_and(region1 <> region2) OVER (PARTITION BY batch_start_s, mmsi1, mmsi2) AS missed
FROM snapshot_pairs WHERE distance_m > 0 AND distance_m < 100
QUALIFY row_number() OVER (PARTITION BY batch_start_s, mmsi1, mmsi2 ORDER BY minute_s) = 1
