-- Each line's status.
SELECT file, line_no, status, reason FROM sentences
