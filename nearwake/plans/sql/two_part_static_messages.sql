-- Type 5 messages, joined from their two lines.
WITH joined AS (
    SELECT file, line_no, rx_s, fields[6] || lead(fields[6]) OVER thread AS payload
    FROM sentences WHERE status <> 'malformed' AND fields[2] = '2'
    WINDOW thread AS (PARTITION BY file, fields[4], fields[5] ORDER BY line_no)
    QUALIFY fields[3] = '1' AND lead(fields[3]) OVER thread = '2'
), unarmoured AS (
    SELECT *,
        array_to_string(list_transform(string_split(payload, ''),
            lambda c: lpad(bin(ascii(c) - if(ascii(c) < 96, 48, 56)), 6, '0')), '') AS bits
    FROM joined WHERE regexp_full_match(payload, '5[0-W`-w]{70,}')
)
SELECT file, line_no, rx_s, ('0b' || bits[9:38])::BIGINT AS mmsi,
    rtrim(array_to_string(list_transform(range(71, 112, 6), lambda i:
        chr(('0b' || if(bits[i] = '0', '1', '') || bits[i:i + 5])::INT)), ''), '@ ') AS callsign,
    rtrim(array_to_string(list_transform(range(113, 232, 6), lambda i:
        chr(('0b' || if(bits[i] = '0', '1', '') || bits[i:i + 5])::INT)), ''), '@ ') AS name,
    ('0b' || bits[233:240])::INT AS ship_type,
    ('0b' || bits[295:302])::INT / 10 AS draught_m,
    rtrim(array_to_string(list_transform(range(303, 422, 6), lambda i:
        chr(('0b' || if(bits[i] = '0', '1', '') || bits[i:i + 5])::INT)), ''), '@ ') AS destination
FROM unarmoured
