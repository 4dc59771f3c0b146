-- Per log file, the run that loads it and what it holds.
SELECT file, if(row_number() OVER (ORDER BY file) % 2 = 1, 1, 2) AS run_no, count(*) AS n_lines,
    count(*) FILTER (status = 'ok') AS n_messages,
    min(rx_s) FILTER (status = 'ok') AS first_rx_s,
    max(rx_s) FILTER (status = 'ok') AS last_rx_s
FROM sentences GROUP BY file
