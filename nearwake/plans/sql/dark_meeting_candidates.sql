-- For each step of over half an hour, the overlapping one that needs the least speed to swap ends.
WITH silences AS (
    SELECT mmsi, from_s, from_lat, from_lon, rx_s, lat, lon FROM steps WHERE step_s > 1800
), crossings AS (
    SELECT a.mmsi, a.from_s AS start_s, a.rx_s AS end_s,
        b.mmsi AS partner_mmsi, b.from_s AS partner_start_s,
        least(a.rx_s, b.rx_s) - greatest(a.from_s, b.from_s) AS overlap_s,
        2 * 6373000 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.from_lat) / 2), 2)
            + cos(radians(a.from_lat)) * cos(radians(b.lat))
            * pow(sin(radians(b.lon - a.from_lon) / 2), 2))))
            / (b.rx_s - a.from_s) * 3600 / 1852 AS crossing_kn
    FROM silences a JOIN silences b ON a.mmsi <> b.mmsi
    WHERE overlap_s >= 600
), partners AS (
    SELECT there.* EXCLUDE (crossing_kn), greatest(there.crossing_kn, back.crossing_kn) AS needed_kn
    FROM crossings there JOIN crossings back
        ON back.mmsi = there.partner_mmsi AND back.start_s = there.partner_start_s
        AND back.partner_mmsi = there.mmsi AND back.partner_start_s = there.start_s
)
SELECT * FROM partners WHERE needed_kn <= 20
QUALIFY row_number() OVER (
    PARTITION BY mmsi, start_s ORDER BY needed_kn, partner_mmsi, partner_start_s) = 1
