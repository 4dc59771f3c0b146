-- The messages of the raw logs, with what is derived from each row alone.
SELECT *,
    floor(rx_s / 60)::BIGINT * 60 AS minute_s,
    floor(rx_s / 1800)::BIGINT * 1800 AS batch_start_s,
    coalesce(abs(lat) < 90 AND abs(lon) < 180 AND lat <> 0 AND lon <> 0, false) AS located,
    if(located, (100 * if(lat >= 0, 10 + floor(lat / 10), 9 - floor(-lat / 10))
        + if(lon >= 0, 19 + floor(lon / 10), 18 - floor(-lon / 10)))::INT, NULL) AS region,
    located AND mmsi IS NOT NULL AS valid,
    rx_s IS NOT NULL AND utc_second IS NOT NULL AS timed,
    valid AND timed AND sog > 0 AS usable
FROM messages
