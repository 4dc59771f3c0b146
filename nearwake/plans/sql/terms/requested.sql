-- One row per request and vessel that it names.
SELECT request_id, batch_end_s, 1 AS track_no, mmsi1 AS mmsi FROM track_requests
UNION ALL
SELECT request_id, batch_end_s, 2, mmsi2 FROM track_requests WHERE mmsi2 IS NOT NULL
