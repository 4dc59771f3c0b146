-- Steps of over half an hour, and the vessels met around them.
SELECT mmsi, from_s AS start_s, rx_s AS end_s, from_lat AS lat, from_lon AS lon, step_m AS moved_m,
    (SELECT count(DISTINCT mmsi2) FROM close_pairs p
        WHERE mmsi1 = mmsi AND p.minute_s BETWEEN from_s - 1800 AND rx_s + 1800) AS n_partners
FROM steps WHERE step_s > 1800
