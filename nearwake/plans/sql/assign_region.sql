-- Each valid report's region.
SELECT file, line_no, lat, lon, region FROM reports WHERE valid
