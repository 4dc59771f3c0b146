-- The rows after each stage of detection.
SELECT 1 AS stage_no, 'read' AS stage, count(*) AS n_rows FROM sentences
UNION ALL SELECT 2, 'decoded', count(*) FROM messages
UNION ALL SELECT 3, 'valid', count(*) FROM logged_reports WHERE valid
UNION ALL SELECT 4, 'deduplicated', count(*) FROM logged_snapshots
UNION ALL SELECT 5, 'flagged', count(*) FROM logged_encounters
