-- Each vessel's days, with the parts of its steps that overlap them.
WITH days AS (
    SELECT mmsi, floor(rx_s / 86400)::BIGINT * 86400 AS day_s, count(*) AS n_fixes
    FROM fixes GROUP BY ALL
), parts AS (
    SELECT days.*, step_m, step_s,
        CASE WHEN step_s > 600 OR jump THEN 'unknown' WHEN from_sog > 0 THEN 'moving'
            WHEN from_s IS NOT NULL THEN 'still' END AS kind,
        greatest(0, least(rx_s, day_s + 86400) - greatest(from_s, day_s)) AS inside_s
    FROM days JOIN steps USING (mmsi)
), met AS (
    SELECT mmsi1 AS mmsi, floor(minute_s / 86400)::BIGINT * 86400 AS day_s,
        count(*) AS n, count(DISTINCT mmsi2) AS n_distinct
    FROM encounters GROUP BY ALL
)
SELECT mmsi, day_s, n_fixes,
    sum(if(kind = 'moving', inside_s, 0))::BIGINT AS moving_s,
    sum(if(kind = 'still', inside_s, 0))::BIGINT AS still_s,
    sum(if(kind = 'unknown', inside_s, 0))::BIGINT AS unknown_s,
    sum(if(kind = 'moving', step_m * inside_s / step_s, 0)) AS sailed_m,
    coalesce(n, 0) AS n_encounters, coalesce(n_distinct, 0) AS n_partners
FROM parts LEFT JOIN met USING (mmsi, day_s) GROUP BY ALL
