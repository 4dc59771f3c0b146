-- The totals after each log file.
SELECT *, (sum(n_lines) OVER (ORDER BY file))::BIGINT AS total_lines,
    (sum(n_decoded) OVER (ORDER BY file))::BIGINT AS total_decoded,
    total_decoded / total_lines AS running_rate
FROM (
    SELECT file, count(*) AS n_lines, count(*) FILTER (status = 'ok') AS n_decoded
    FROM sentences GROUP BY file
)
