-- Each report's batch.
SELECT file, line_no, rx_s, minute_s, batch_start_s FROM reports
