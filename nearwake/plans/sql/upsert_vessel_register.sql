-- Each vessel's latest name, call sign and ship type.
SELECT mmsi,
    last(name ORDER BY rx_s, file, line_no) FILTER (name <> '') AS name,
    last(callsign ORDER BY rx_s, file, line_no) FILTER (callsign <> '') AS callsign,
    last(ship_type ORDER BY rx_s, file, line_no) FILTER (ship_type <> 0) AS ship_type,
    count(DISTINCT nullif(name, '')) AS n_names, min(rx_s) AS first_rx_s, max(rx_s) AS last_rx_s
FROM messages WHERE msg_type IN (19, 24) AND rx_s IS NOT NULL GROUP BY mmsi
