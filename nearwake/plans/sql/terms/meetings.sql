-- The distinct batches and unordered pairs of the saved encounters.
SELECT DISTINCT batch_start_s, least(mmsi1, mmsi2) AS mmsi1, greatest(mmsi1, mmsi2) AS mmsi2
FROM saved_encounters WHERE mmsi1 <> mmsi2
