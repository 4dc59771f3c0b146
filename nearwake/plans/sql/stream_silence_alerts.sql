-- Moving fixes followed by over ten minutes of silence.
SELECT mmsi, rx_s AS last_s, lat, lon,
    lead(rx_s) OVER (PARTITION BY mmsi ORDER BY rx_s) AS resumed_s
FROM fixes
QUALIFY sog > 0 AND coalesce(resumed_s, max(rx_s) OVER ()) - rx_s > 600
