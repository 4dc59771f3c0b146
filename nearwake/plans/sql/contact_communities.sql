-- Ten synchronous steps of label propagation.
WITH RECURSIVE links AS (
    SELECT mmsi, partner, count(*) AS weight FROM contacts GROUP BY ALL
), voters AS (
    SELECT * FROM links UNION ALL SELECT mmsi, mmsi, max(weight) FROM links GROUP BY mmsi
), labelled(step, mmsi, label) AS (
    SELECT DISTINCT 0, mmsi, mmsi FROM links
    UNION ALL
    SELECT step + 1, partner, first(label ORDER BY votes DESC, label)
    FROM (
        SELECT step, partner, label, sum(weight) AS votes
        FROM labelled JOIN voters USING (mmsi) WHERE step < 10 GROUP BY ALL
    )
    GROUP BY step, partner
)
SELECT mmsi, label AS community_id, count(*) OVER (PARTITION BY label) AS community_size
FROM labelled WHERE step = 10
