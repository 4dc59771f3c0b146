-- Visits with a stop in connected harbour water, and the vessels met outside it the day before.
WITH RECURSIVE water AS (
    SELECT DISTINCT y + dy AS y, x + dx AS x FROM harbours, range(-1, 2) a(dy), range(-1, 2) b(dx)
), reached AS (
    SELECT y, x, [y, x] AS berth FROM harbours
    UNION
    SELECT w.y, w.x, berth
    FROM reached r JOIN water w ON abs(w.y - r.y) <= 1 AND abs(w.x - r.x) <= 1
), gaps AS (
    SELECT *, rx_s - lag(rx_s) OVER (PARTITION BY mmsi, berth ORDER BY rx_s) AS gap_s
    FROM fixes JOIN (SELECT y, x, min(berth) AS berth FROM reached GROUP BY y, x)
        ON y = floor(100 * lat) AND x = floor(100 * lon)
), numbered AS (
    SELECT *, count(*) FILTER (gap_s > 1800) OVER (PARTITION BY mmsi, berth ORDER BY rx_s) AS visit
    FROM gaps
), calls AS (
    SELECT mmsi, min(rx_s) AS start_s, max(rx_s) AS end_s,
        berth[1]::INT AS cell_y, berth[2]::INT AS cell_x, count(*) AS n_fixes
    FROM numbered GROUP BY mmsi, berth, visit HAVING bool_or(sog = 0)
), at_sea AS (
    SELECT mmsi1, mmsi2, minute_s
    FROM close_pairs ANTI JOIN water ON y = floor(100 * lat) AND x = floor(100 * lon)
)
SELECT calls.*, count(DISTINCT mmsi2) AS n_met_at_sea
FROM calls LEFT JOIN at_sea ON mmsi1 = mmsi AND minute_s >= start_s - 86400 AND minute_s < start_s
GROUP BY ALL
