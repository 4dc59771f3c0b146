-- The distance between each request's vessels, per minute.
WITH earliest AS (
    SELECT * FROM fixes JOIN requested USING (mmsi)
    WHERE batch_end_s IS NULL OR rx_s >= batch_end_s - 3600 AND rx_s < batch_end_s + 1800
    QUALIFY row_number() OVER (PARTITION BY request_id, track_no, minute_s ORDER BY rx_s) = 1
)
SELECT request_id, minute_s,
    2 * 6373000 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat))
        * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_m,
    a.sog AS sog1, b.sog AS sog2,
    row_number() OVER (PARTITION BY request_id ORDER BY round(distance_m, 3), minute_s) = 1
        AS is_closest
FROM earliest a JOIN earliest b USING (request_id, minute_s)
WHERE a.track_no = 1 AND b.track_no = 2 AND a.mmsi <> b.mmsi
