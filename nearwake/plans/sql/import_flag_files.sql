-- Every record of the encounter text files.
SELECT file, line_no, batch_label, minute_s, lat, lon, mmsi1, mmsi2, distance_m FROM records
