-- Each valid, timed broadcast once.
SELECT DISTINCT mmsi, minute_s, msg_type, utc_second, lat, lon, region
FROM reports WHERE valid AND timed
