-- The vessel minutes in both feeds and in only one.
WITH logged AS (
    SELECT DISTINCT region, batch_start_s, minute_s, mmsi FROM logged_reports WHERE valid AND timed
), delivered AS (
    SELECT DISTINCT region, batch_start_s, minute_s, mmsi FROM reports WHERE valid AND timed
)
SELECT region, batch_start_s, count(*) FILTER (l.mmsi = d.mmsi) AS n_both,
    count(*) FILTER (d.mmsi IS NULL) AS n_logs_only,
    count(*) FILTER (l.mmsi IS NULL) AS n_reports_only,
    n_logs_only * n_reports_only / (n_both + 1) AS est_unheard
FROM logged l FULL JOIN delivered d USING (region, batch_start_s, minute_s, mmsi)
GROUP BY region, batch_start_s
