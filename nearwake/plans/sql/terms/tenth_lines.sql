-- Every tenth log line in arrival order.
SELECT row_number() OVER (ORDER BY file, line_no) AS sample_no, file, line_no, line
FROM sentences QUALIFY sample_no % 10 = 0
