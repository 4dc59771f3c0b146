-- Each vessel's network, by spreading every MMSI to all greater ones in reach.
WITH RECURSIVE links AS (
    SELECT DISTINCT mmsi, partner FROM contacts
), spread(mmsi, origin) AS (
    SELECT mmsi, mmsi FROM links
    UNION
    SELECT partner, origin FROM spread JOIN links USING (mmsi) WHERE origin < partner
)
SELECT mmsi, network_id, count(*) OVER (PARTITION BY network_id) AS network_size, n_partners
FROM (SELECT mmsi, min(origin) AS network_id FROM spread GROUP BY mmsi)
JOIN (SELECT mmsi, count(*) AS n_partners FROM links GROUP BY mmsi) USING (mmsi)
