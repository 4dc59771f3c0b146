-- Every close pair.
SELECT minute_s, lat, lon, mmsi1, mmsi2, distance_m FROM close_pairs
