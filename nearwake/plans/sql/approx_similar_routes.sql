-- All pairs of routes that share half of their cells.
WITH routes AS (
    SELECT *, count(*) OVER (PARTITION BY mmsi) AS size
    FROM (SELECT DISTINCT mmsi, floor(100 * lat) AS y, floor(100 * lon) AS x FROM snapshots)
    QUALIFY size >= 5
)
SELECT a.mmsi AS mmsi1, b.mmsi AS mmsi2, count(*) AS n_shared,
    n_shared / (a.size + b.size - n_shared) AS jaccard
FROM routes a JOIN routes b USING (y, x) WHERE a.mmsi < b.mmsi
GROUP BY a.mmsi, b.mmsi, a.size, b.size HAVING jaccard >= 0.5
