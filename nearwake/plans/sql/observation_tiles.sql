-- Reports and vessels per map tile.
SELECT zoom,
    least(floor(2 ** zoom * (lon + 180) / 360), 2 ** zoom - 1)::INT AS tile_x,
    greatest(floor(2 ** zoom * (asinh(tan(radians(lat))) + asinh(tan(radians(80)))) / (2 * pi())),
        0)::INT AS tile_y,
    count(*) AS n_points, count(*) FILTER (sog > 0) AS n_moving, count(DISTINCT mmsi) AS n_vessels
FROM (SELECT *, unnest([0, 4, 8, 12]) AS zoom FROM position_reports)
WHERE lat <> 0 AND lon <> 0 AND abs(lat) <= 80 AND abs(lon) <= 180
GROUP BY ALL
