-- Receive time minus broadcast time, per station.
SELECT mmsi, count(*) AS n_messages, count(rx_s - station_s) AS n_compared,
    min(rx_s - station_s) AS min_offset_s, median(rx_s - station_s) AS median_offset_s,
    max(rx_s - station_s) AS max_offset_s
FROM messages WHERE msg_type = 4 GROUP BY mmsi
