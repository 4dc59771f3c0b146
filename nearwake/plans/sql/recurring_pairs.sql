-- Pairs with meetings on three or more days.
WITH streaks AS (
    SELECT *, day - dense_rank() OVER (PARTITION BY mmsi1, mmsi2 ORDER BY day) AS streak
    FROM (SELECT *, floor(batch_start_s / 86400) AS day FROM meetings)
)
SELECT mmsi1, mmsi2, count(*) AS n_meetings, count(DISTINCT day) AS n_days,
    min(batch_start_s) AS first_batch_s, max(batch_start_s) AS last_batch_s,
    max(streak_days) AS longest_streak
FROM (
    SELECT *, count(DISTINCT day) OVER (PARTITION BY mmsi1, mmsi2, streak) AS streak_days
    FROM streaks
)
GROUP BY mmsi1, mmsi2 HAVING n_days >= 3
