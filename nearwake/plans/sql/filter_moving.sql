-- The moving reports.
SELECT * FROM position_reports WHERE sog > 0
