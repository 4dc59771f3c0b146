-- Each report's minute.
SELECT file, line_no, rx_s, minute_s FROM reports
