-- Each distinct report with the first reason for which it is dropped.
SELECT file, line_no, mmsi, count(*) AS n_copies,
    CASE
        WHEN mmsi IS NULL THEN 'no_mmsi'
        WHEN NOT located THEN 'bad_position'
        WHEN NOT timed THEN 'untimed'
        WHEN usable THEN 'kept'
        ELSE 'not_moving'
    END AS verdict,
    minute_s, batch_start_s, region
FROM reports GROUP BY ALL
