-- Each log file with the label of its group of 30.
SELECT file, (row_number() OVER (ORDER BY file) + 29) // 30 * 30 AS batch_label
FROM sentences GROUP BY file
