-- MMSIs with many jumps.
SELECT mmsi, count(step_s) AS n_steps, count(*) FILTER (jump) AS n_jumps,
    max(step_m) FILTER (jump) AS max_jump_m, min(rx_s) FILTER (jump) AS first_jump_s,
    count(DISTINCT region) AS n_regions
FROM steps GROUP BY mmsi HAVING n_jumps >= 5 AND 10 * n_jumps >= n_steps
