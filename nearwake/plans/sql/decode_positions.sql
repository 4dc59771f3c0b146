-- The messages of vessels and aircraft under way.
SELECT file, line_no, msg_type, mmsi, utc_second, lat, lon, sog, cog, heading
FROM messages WHERE msg_type IN (1, 2, 3, 9, 18, 19)
