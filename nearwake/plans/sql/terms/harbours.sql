-- The cells in which three vessels have lain still.
SELECT floor(100 * lat) AS y, floor(100 * lon) AS x
FROM fixes WHERE sog = 0 GROUP BY y, x HAVING count(DISTINCT mmsi) >= 3
