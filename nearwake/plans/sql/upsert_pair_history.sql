-- Each pair's batches in the saved history and the decoded feed together.
SELECT mmsi1, mmsi2, count(DISTINCT batch_start_s) AS n_batches,
    min(batch_start_s) AS first_batch_s, max(batch_start_s) AS last_batch_s,
    CASE count(*) FILTER (saved)
        WHEN 0 THEN 'inserted' WHEN n_batches THEN 'unchanged' ELSE 'updated'
    END AS outcome
FROM (
    SELECT batch_start_s, mmsi1, mmsi2, true AS saved FROM meetings
    UNION ALL
    SELECT batch_start_s, mmsi1, mmsi2, false FROM encounters WHERE mmsi1 < mmsi2
)
GROUP BY mmsi1, mmsi2
