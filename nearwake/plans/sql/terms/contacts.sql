-- The meetings in both directions.
SELECT batch_start_s, mmsi1 AS mmsi, mmsi2 AS partner FROM meetings
UNION ALL
SELECT batch_start_s, mmsi2, mmsi1 FROM meetings
