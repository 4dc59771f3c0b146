-- The points of each label's vessels in its own and the neighbouring groups of files.
WITH flagged AS (
    SELECT DISTINCT batch_label, mmsi1 AS mmsi FROM file_batch_encounters
), numbered AS (
    SELECT w.batch_label, file, line_no,
        row_number() OVER (PARTITION BY w.batch_label ORDER BY file, line_no) AS sample_no
    FROM sentences JOIN file_labels own USING (file)
    JOIN (SELECT DISTINCT batch_label FROM flagged) w ON abs(w.batch_label - own.batch_label) <= 30
)
SELECT batch_label, sample_no, file, line_no, mmsi, rx_s,
    6370997 * cos(radians(20)) * radians(lon + 160) AS map_x,
    6370997 * cos(radians(20)) * (asinh(tan(radians(lat))) + asinh(tan(radians(80)))) AS map_y
FROM numbered JOIN messages USING (file, line_no) JOIN flagged USING (batch_label, mmsi)
WHERE lat <> 0 AND lon <> 0 AND abs(lat) <= 80 AND abs(lon) <= 160
