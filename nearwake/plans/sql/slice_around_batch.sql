-- The reports of each request's vessels around its batch.
SELECT request_id, batch_end_s, track_no, mmsi, file, line_no, rx_s, lat, lon
FROM position_reports JOIN requested USING (mmsi)
WHERE rx_s >= batch_end_s - 3600 AND rx_s < batch_end_s + 1800
