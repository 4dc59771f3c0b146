-- The encounters within every 30 log files.
SELECT * FROM file_batch_encounters
