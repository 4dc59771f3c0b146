-- The encounters with a shared MMSI or a wild position on either side.
SELECT batch_start_s, minute_s, lat, lon, mmsi1, mmsi2, distance_m,
    if(shared, 'shared_mmsi', 'spike') AS doubt
FROM (
    SELECT *,
        EXISTS (FROM suspects WHERE mmsi IN (mmsi1, mmsi2)) AS shared,
        EXISTS (
            FROM spikes s
            WHERE floor(rx_s / 60) * 60 = minute_s
                AND (mmsi = mmsi1 AND s.lat = e.lat AND s.lon = e.lon
                    OR mmsi = mmsi2 AND s.lat = lat2 AND s.lon = lon2)
        ) AS wild
    FROM encounters e
)
WHERE shared OR wild
