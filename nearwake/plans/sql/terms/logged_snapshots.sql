-- Each moving vessel's first-arriving report in a minute of the raw logs.
SELECT * FROM logged_reports WHERE usable
QUALIFY row_number() OVER (PARTITION BY minute_s, mmsi ORDER BY file, line_no) = 1
