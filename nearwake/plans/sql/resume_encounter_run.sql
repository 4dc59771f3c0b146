-- The encounters, with the run that does the first or second half of the batches.
SELECT batch_start_s, minute_s, lat, lon, mmsi1, mmsi2, distance_m, run_no
FROM encounters JOIN (
    SELECT batch_start_s,
        if(row_number() OVER (ORDER BY batch_start_s) <= count(*) OVER () // 2, 1, 2) AS run_no
    FROM snapshots GROUP BY batch_start_s
) USING (batch_start_s)
