-- Groups of three or more per minute.
SELECT m.minute_s, group_id, min(region1) AS region, count(DISTINCT mmsi) AS n_vessels,
    count(*) // 2 AS n_links, array_to_string(list_sort(list(DISTINCT mmsi)), ',') AS members
FROM group_members m JOIN close_pairs p ON p.minute_s = m.minute_s AND mmsi1 = mmsi
GROUP BY m.minute_s, group_id HAVING n_vessels >= 3
