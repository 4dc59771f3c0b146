-- The encounters in the decoded feed.
SELECT batch_start_s, minute_s, lat, lon, mmsi1, mmsi2, distance_m FROM encounters
