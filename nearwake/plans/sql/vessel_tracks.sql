-- The points of each request's two tracks.
SELECT request_id, track_no,
    row_number() OVER (PARTITION BY request_id, track_no ORDER BY file, line_no) AS point_no,
    mmsi, rx_s, lat, lon,
    6370997 * cos(radians(20)) * radians(lon + 160) AS map_x,
    6370997 * cos(radians(20)) * (asinh(tan(radians(lat))) + asinh(tan(radians(80)))) AS map_y
FROM messages JOIN requested USING (mmsi)
WHERE lat <> 0 AND lon <> 0 AND abs(lat) <= 80 AND abs(lon) <= 160
    AND (batch_end_s IS NULL OR rx_s >= batch_end_s - 3600 AND rx_s < batch_end_s + 1800)
