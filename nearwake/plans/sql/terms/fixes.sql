-- Each vessel's first-arriving report with a speed in a second.
SELECT * FROM reports WHERE valid AND timed AND sog IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY mmsi, rx_s ORDER BY file, line_no) = 1
