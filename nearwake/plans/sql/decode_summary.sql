-- The archive's totals.
SELECT count(DISTINCT file) AS n_files, count(*) AS n_lines,
    count(*) FILTER (status = 'ok') AS n_decoded, n_decoded / nullif(n_lines, 0) AS decode_rate,
    (SELECT count(*) FROM messages
        WHERE lat <> 0 AND lon <> 0 AND abs(lat) <= 80 AND abs(lon) <= 180) AS n_points
FROM sentences
