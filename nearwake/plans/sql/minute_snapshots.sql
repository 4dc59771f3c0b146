-- One position per moving vessel and minute.
SELECT minute_s, mmsi, lat, lon, region FROM snapshots
