-- Each own stamp's time.
SELECT file, line_no, own_stamp, rx_s FROM sentences WHERE own_stamp IS NOT NULL
