-- The angle between the courses at each encounter.
SELECT batch_start_s, mmsi1, mmsi2, minute_s, sog1, sog2,
    if(cog1 >= 0 AND cog1 < 360 AND cog2 >= 0 AND cog2 < 360,
        round(180 - abs(abs(cog1 - cog2) - 180), 1), NULL) AS angle_deg,
    CASE
        WHEN angle_deg IS NULL THEN 'unknown'
        WHEN angle_deg <= 45 THEN 'same_way'
        WHEN angle_deg >= 135 THEN 'head_on'
        ELSE 'crossing'
    END AS kind
FROM encounters WHERE mmsi1 < mmsi2
