-- The single wild positions.
SELECT * FROM spikes
