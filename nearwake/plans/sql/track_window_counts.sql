-- What the window of each label and requested batch holds, in full and on every tenth line.
WITH chosen AS (
    SELECT DISTINCT 'label' AS chosen_by, batch_label AS window_id FROM file_labels
    UNION
    SELECT 'time', batch_end_s FROM track_requests WHERE batch_end_s IS NOT NULL
), named AS (
    SELECT DISTINCT chosen_by, window_id, mmsi, true AS is_named
    FROM chosen JOIN requested ON chosen_by = 'label' OR batch_end_s = window_id
), numbered AS (
    SELECT chosen_by, window_id, file, line_no, status,
        row_number() OVER (PARTITION BY chosen_by, window_id ORDER BY file, line_no) AS sample_no
    FROM sentences JOIN file_labels USING (file)
    JOIN chosen ON if(chosen_by = 'label', abs(batch_label - window_id) <= 30,
        rx_s >= window_id - 3600 AND rx_s < window_id + 1800)
), assessed AS (
    SELECT numbered.*,
        is_named AND lat <> 0 AND lon <> 0 AND abs(lat) <= 80 AND abs(lon) <= 160 AS drawn
    FROM numbered LEFT JOIN messages USING (file, line_no)
    LEFT JOIN named USING (chosen_by, window_id, mmsi)
)
SELECT chosen_by, window_id, every_n, count(DISTINCT file) AS n_files, count(file) AS n_lines,
    count(*) FILTER (sample_no % every_n = 0 AND status = 'ok') AS n_decoded,
    n_decoded / nullif(n_lines, 0) AS decode_rate,
    count(*) FILTER (sample_no % every_n = 0 AND drawn) AS n_points
FROM (SELECT *, unnest([1, 10]) AS every_n FROM chosen)
LEFT JOIN assessed USING (chosen_by, window_id)
GROUP BY chosen_by, window_id, every_n
