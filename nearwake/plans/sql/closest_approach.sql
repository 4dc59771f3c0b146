-- Each pair's closest minute per batch.
SELECT batch_start_s, mmsi1, mmsi2, count(*) OVER pair AS n_minutes,
    min(minute_s) OVER pair AS first_minute_s, minute_s AS closest_minute_s,
    distance_m, lat, lon, sog1, sog2
FROM close_pairs WHERE mmsi1 < mmsi2
WINDOW pair AS (PARTITION BY batch_start_s, mmsi1, mmsi2)
QUALIFY row_number() OVER (pair ORDER BY round(distance_m, 3), minute_s) = 1
