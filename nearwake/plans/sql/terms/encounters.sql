-- The encounters of the decoded feed.
SELECT * FROM close_pairs
QUALIFY row_number() OVER (PARTITION BY batch_start_s, mmsi1, mmsi2 ORDER BY minute_s) = 1
