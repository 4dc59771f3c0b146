-- The messages of each request's vessels around its batch.
SELECT request_id, track_no, m.*
FROM messages m JOIN requested r ON m.mmsi = r.mmsi
WHERE rx_s >= batch_end_s - 3600 AND rx_s < batch_end_s + 1800
