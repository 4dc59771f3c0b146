-- Traffic per region in half-hour windows that start every five minutes.
SELECT floor(rx_s / 300)::BIGINT * 300 - back_s AS window_start_s, region, count(*) AS n_reports,
    count(*) FILTER (sog > 0) AS n_moving, count(DISTINCT mmsi) AS n_vessels
FROM (SELECT *, unnest(range(0, 1800, 300)) AS back_s FROM reports WHERE valid AND timed)
GROUP BY ALL
