-- The reports of each request's vessels.
SELECT request_id, batch_end_s, track_no, mmsi, file, line_no, rx_s, lat, lon
FROM position_reports JOIN requested USING (mmsi)
