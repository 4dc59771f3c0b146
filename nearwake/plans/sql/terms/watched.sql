-- The vessels under a standing request.
SELECT mmsi, min(request_id) AS request_id FROM requested WHERE batch_end_s IS NULL GROUP BY mmsi
