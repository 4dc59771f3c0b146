-- Encounters with each vessel's latest name.
WITH names AS (SELECT * FROM messages WHERE msg_type IN (19, 24) AND name <> '')
SELECT batch_start_s, mmsi1, mmsi2, minute_s, distance_m,
    (SELECT last(name ORDER BY rx_s, file, line_no) FROM names
        WHERE mmsi = mmsi1 AND rx_s < minute_s + 60) AS name1,
    (SELECT last(name ORDER BY rx_s, file, line_no) FROM names
        WHERE mmsi = mmsi2 AND rx_s < minute_s + 60) AS name2
FROM encounters WHERE mmsi1 < mmsi2
