-- Connected areas of dense cells.
WITH RECURSIVE dense AS (
    SELECT cell_y, cell_x FROM located_encounters GROUP BY cell_y, cell_x
    HAVING count(DISTINCT (batch_start_s, least(mmsi1, mmsi2), greatest(mmsi1, mmsi2))) >= 3
), chains(cell_y, cell_x, y, x) AS (
    SELECT cell_y, cell_x, cell_y, cell_x FROM dense
    UNION
    SELECT c.cell_y, c.cell_x, d.cell_y, d.cell_x
    FROM chains c JOIN dense d ON abs(d.cell_y - y) <= 1 AND abs(d.cell_x - x) <= 1
), areas AS (
    SELECT cell_y, cell_x, min([y, x]) AS corner FROM chains GROUP BY ALL
)
SELECT corner[1] AS cell_y, corner[2] AS cell_x, count(DISTINCT (a.cell_y, a.cell_x)) AS n_cells,
    count(DISTINCT (batch_start_s, least(mmsi1, mmsi2), greatest(mmsi1, mmsi2))) AS n_meetings,
    len(list_distinct(list(mmsi1) || list(mmsi2))) AS n_vessels,
    min(lat) AS min_lat, max(lat) AS max_lat, min(lon) AS min_lon, max(lon) AS max_lon
FROM located_encounters JOIN areas a USING (cell_y, cell_x) GROUP BY corner
