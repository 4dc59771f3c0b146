-- Every line with its time and status.
SELECT file, line_no, own_stamp, stamp, rx_s, payload, fill, status FROM sentences
