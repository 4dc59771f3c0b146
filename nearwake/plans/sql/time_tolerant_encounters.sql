-- Per batch and pair, the close moving fixes at most 30 seconds apart.
SELECT floor(match_s / 1800)::BIGINT * 1800 AS batch_start_s, mmsi1, mmsi2, count(*) AS n_matches,
    min(match_s) AS first_s, max(match_s) AS last_s, min(distance_m) AS min_distance_m
FROM (
    SELECT a.mmsi AS mmsi1, b.mmsi AS mmsi2, least(a.rx_s, b.rx_s) AS match_s,
        2 * 6373000 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat))
            * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_m
    FROM (SELECT *, unnest(range(rx_s - 30, rx_s + 31)) AS other_s FROM fixes) a
    JOIN fixes b ON a.other_s = b.rx_s AND a.mmsi < b.mmsi
    WHERE a.sog > 0 AND b.sog > 0 AND distance_m > 0 AND distance_m < 100
)
GROUP BY ALL
