-- Steps from one region into another.
SELECT from_region, region AS to_region, count(*) AS n_crossings,
    count(DISTINCT mmsi) AS n_vessels, min(rx_s) AS first_s, max(rx_s) AS last_s
FROM steps WHERE from_region <> region AND NOT jump GROUP BY ALL
