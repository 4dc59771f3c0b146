-- The earliest of all the hops that a chain in time order can take.
WITH RECURSIVE hops(mmsi, reached_s, via_mmsi) AS (
    SELECT partner, batch_start_s, mmsi FROM contacts JOIN watched USING (mmsi)
    UNION
    SELECT partner, batch_start_s, mmsi
    FROM hops JOIN contacts USING (mmsi) WHERE batch_start_s > reached_s
)
SELECT *, via_mmsi IN (SELECT mmsi FROM watched) AS from_source
FROM hops ANTI JOIN watched USING (mmsi)
QUALIFY row_number() OVER (PARTITION BY mmsi ORDER BY reached_s, via_mmsi) = 1
