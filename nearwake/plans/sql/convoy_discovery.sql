-- Groups intersected minute after minute, less those that another such set includes.
WITH RECURSIVE gatherings AS (
    SELECT minute_s, list(mmsi ORDER BY mmsi) AS vessels
    FROM group_members GROUP BY minute_s, group_id HAVING count(*) >= 3
), together(vessels, start_s, end_s) AS (
    SELECT vessels, minute_s, minute_s FROM gatherings
    UNION
    SELECT list_sort(list_intersect(t.vessels, g.vessels)) AS kept, start_s, minute_s
    FROM together t JOIN gatherings g ON minute_s = end_s + 60 WHERE len(kept) >= 3
), by_member AS (
    SELECT *, unnest(vessels) AS mmsi FROM together
)
SELECT array_to_string(vessels, ',') AS members, start_s, end_s, len(vessels) AS n_vessels
FROM together c
WHERE end_s - start_s >= 120 AND NOT EXISTS (
    FROM by_member o
    WHERE o.mmsi = c.vessels[1] AND o.start_s <= c.start_s AND o.end_s >= c.end_s
        AND list_has_all(o.vessels, c.vessels)
        AND (o.vessels, o.start_s, o.end_s) <> (c.vessels, c.start_s, c.end_s)
)
