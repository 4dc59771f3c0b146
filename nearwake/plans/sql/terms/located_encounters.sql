-- The saved rows with two different vessels and a valid position.
SELECT *, floor(100 * lat)::INT AS cell_y, floor(100 * lon)::INT AS cell_x,
    (100 * if(lat >= 0, 10 + floor(lat / 10), 9 - floor(-lat / 10))
        + if(lon >= 0, 19 + floor(lon / 10), 18 - floor(-lon / 10)))::INT AS region
FROM saved_encounters
WHERE mmsi1 <> mmsi2 AND abs(lat) < 90 AND abs(lon) < 180 AND lat <> 0 AND lon <> 0
