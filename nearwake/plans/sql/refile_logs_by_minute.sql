-- The timed, well-formed lines in one file per minute, without later copies of those that decode.
WITH fit AS (
    SELECT file AS old_file, line_no AS old_line_no, rx_s, status, rx_s // 60 * 60 AS minute_s,
        line[length(regexp_extract(line, '^[^!,]*')) + 1:] AS sentence
    FROM sentences WHERE status <> 'malformed' AND rx_s IS NOT NULL
), kept AS (
    SELECT * FROM fit QUALIFY status <> 'ok'
        OR row_number() OVER (PARTITION BY minute_s, sentence ORDER BY old_file, old_line_no) = 1
)
SELECT printf('%010d.txt', minute_s) AS file,
    row_number() OVER (PARTITION BY minute_s ORDER BY old_file, old_line_no) AS line_no,
    rx_s || ' ' || sentence AS line
FROM kept
