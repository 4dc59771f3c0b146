-- The timed reports.
SELECT * FROM position_reports WHERE rx_s IS NOT NULL AND utc_second IS NOT NULL
