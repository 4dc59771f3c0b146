-- The messages that have a position.
SELECT file, line_no, msg_type, mmsi, rx_s, utc_second, lat, lon, sog
FROM messages WHERE msg_type IN (1, 2, 3, 4, 9, 11, 17, 18, 19, 21, 27)
