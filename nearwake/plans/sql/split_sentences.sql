-- Each line's own stamp, payload and fill digit.
SELECT file, line_no, own_stamp, payload, fill FROM sentences
