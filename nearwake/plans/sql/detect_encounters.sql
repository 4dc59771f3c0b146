-- The encounters in the raw logs.
SELECT batch_start_s, minute_s, lat, lon, mmsi1, mmsi2, distance_m FROM logged_encounters
