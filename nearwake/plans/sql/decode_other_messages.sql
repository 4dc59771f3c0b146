-- The messages that cannot give an encounter.
SELECT file, line_no, msg_type, mmsi, lat, lon, station_s, aid_type, part_no, name, ship_type,
    callsign
FROM messages WHERE msg_type NOT IN (1, 2, 3, 9, 18, 19)
