-- Per minute, each vessel of a close pair with the least MMSI that a chain leads to.
WITH RECURSIVE chains(minute_s, mmsi, reached) AS (
    SELECT minute_s, mmsi1, mmsi1 FROM close_pairs
    UNION
    SELECT minute_s, mmsi, mmsi2 FROM chains JOIN close_pairs USING (minute_s) WHERE mmsi1 = reached
)
SELECT minute_s, mmsi, min(reached) AS group_id FROM chains GROUP BY ALL
