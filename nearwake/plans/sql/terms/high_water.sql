-- Per file of the decoded feed, the latest time in all earlier files.
SELECT file,
    max(max(rx_s)) OVER (ORDER BY file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        AS high_water_s
FROM position_reports GROUP BY file
