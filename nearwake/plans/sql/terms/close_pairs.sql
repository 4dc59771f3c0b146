-- The close pairs of the decoded feed, in both directions.
SELECT * FROM snapshot_pairs WHERE region1 = region2 AND distance_m > 0 AND distance_m < 100
