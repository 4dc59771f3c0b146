-- Each sender's latest valid report.
SELECT mmsi, rx_s, lat, lon, sog, region, min(rx_s) OVER (PARTITION BY mmsi) AS first_rx_s
FROM reports WHERE valid AND rx_s IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY mmsi ORDER BY rx_s DESC, file, line_no) = 1
