-- The ten vessels with the most partners per region.
SELECT region,
    (row_number() OVER (PARTITION BY region ORDER BY n_partners DESC, n_meetings DESC, mmsi))::INT
        AS rank_no,
    mmsi, n_partners, n_meetings
FROM (
    SELECT region, mmsi1 AS mmsi, count(DISTINCT mmsi2) AS n_partners,
        count(DISTINCT (batch_start_s, mmsi2)) AS n_meetings
    FROM located_encounters GROUP BY ALL
)
QUALIFY rank_no <= 10
