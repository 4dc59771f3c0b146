-- Snapshots and encounters by region and batch, with subtotals.
SELECT ['region_batch', 'region', 'batch', 'total'][grouping(region, batch_start_s) + 1] AS level,
    region, batch_start_s, count(*) AS n_snapshots, count(DISTINCT mmsi) AS n_vessels,
    coalesce(sum(n), 0)::BIGINT AS n_encounters, 1000 * n_encounters / n_snapshots AS per_1000
FROM snapshots LEFT JOIN (
    SELECT minute_s, mmsi1 AS mmsi, count(*) AS n FROM encounters WHERE mmsi1 < mmsi2 GROUP BY ALL
) USING (minute_s, mmsi)
GROUP BY CUBE (region, batch_start_s) HAVING count(*) > 0
