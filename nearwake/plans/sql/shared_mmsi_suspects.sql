-- The MMSIs that several transponders use.
SELECT * FROM suspects
