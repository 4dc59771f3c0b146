-- Late, untimed and repeated reports per file.
SELECT file, count(DISTINCT line_no) AS n_reports, count(*) - n_reports AS n_repeats,
    count(DISTINCT line_no) FILTER (rx_s IS NULL) AS n_untimed, high_water_s,
    count(DISTINCT line_no) FILTER (high_water_s - rx_s > 120) AS n_late,
    max(high_water_s - rx_s) AS max_lag_s
FROM position_reports JOIN high_water USING (file) GROUP BY file, high_water_s
