-- Five or more unheard minutes between two heard ones.
SELECT region, minute_s + 60 AS start_s,
    lead(minute_s) OVER (PARTITION BY region ORDER BY minute_s) AS end_s,
    (end_s - start_s) // 60 AS n_minutes, count(DISTINCT mmsi) AS n_senders_before
FROM reports WHERE valid AND timed GROUP BY region, minute_s
QUALIFY n_minutes >= 5
