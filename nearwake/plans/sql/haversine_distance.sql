-- The length of the step to each fix.
SELECT mmsi, rx_s, step_m AS distance_m FROM steps
