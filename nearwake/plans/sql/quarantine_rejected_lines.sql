-- The lines that do not decode.
SELECT file, line_no, line, status, reason FROM sentences WHERE status <> 'ok'
