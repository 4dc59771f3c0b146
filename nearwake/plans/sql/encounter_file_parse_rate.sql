-- The totals after each of a day's encounter text files.
WITH counted AS (
    SELECT file,
        try(regexp_extract(file, '/flags([1-9][0-9]*)/part-00000$', 1)::BIGINT) AS batch_label,
        count(*) AS n_lines, count(minute_s) AS n_parsed,
        count(*) FILTER (lat <> 0 AND lon <> 0 AND abs(lat) <= 80 AND abs(lon) <= 180) AS n_points
    FROM flag_lines LEFT JOIN records USING (file, line_no) GROUP BY file
)
SELECT *, (sum(n_lines) OVER so_far)::BIGINT AS total_lines,
    (sum(n_parsed) OVER so_far)::BIGINT AS total_parsed,
    (sum(n_points) OVER so_far)::BIGINT AS total_points,
    total_parsed / total_lines AS running_rate
FROM counted WHERE batch_label <= 1440 AND batch_label % 30 = 0
WINDOW so_far AS (ORDER BY batch_label, file)
