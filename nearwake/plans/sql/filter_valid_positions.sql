-- The valid reports.
SELECT * FROM position_reports
WHERE mmsi IS NOT NULL AND abs(lat) < 90 AND abs(lon) < 180 AND lat <> 0 AND lon <> 0
