-- The decoded lines. Slices of the bit string count from 1 and include both ends.
WITH unarmoured AS (
    SELECT *,
        array_to_string(list_transform(string_split(payload, ''),
            lambda c: lpad(bin(ascii(c) - if(ascii(c) < 96, 48, 56)), 6, '0')), '') AS bits
    FROM sentences WHERE status = 'ok'
), dated AS (
    SELECT *,
        if(msg_type = 24, ('0b' || bits[39:40])::INT, NULL) AS part,
        if(msg_type IN (4, 11), [
            ('0b' || bits[39:52])::INT, ('0b' || bits[53:56])::INT, ('0b' || bits[57:61])::INT,
            ('0b' || bits[62:66])::INT, ('0b' || bits[67:72])::INT, ('0b' || bits[73:78])::INT
        ], NULL) AS t
    FROM unarmoured
)
SELECT file, line_no, stamp, rx_s, payload, msg_type,
    ('0b' || bits[9:38])::BIGINT AS mmsi,
    CASE
        WHEN msg_type IN (1, 2, 3, 9) THEN (('0b' || bits[90:116])::INT - (bits[90]::INT << 27))
        WHEN msg_type IN (18, 19) THEN (('0b' || bits[86:112])::INT - (bits[86]::INT << 27))
        WHEN msg_type IN (4, 11) THEN (('0b' || bits[108:134])::INT - (bits[108]::INT << 27))
        WHEN msg_type = 17 THEN (('0b' || bits[59:75])::INT - (bits[59]::INT << 17))
        WHEN msg_type = 21 THEN (('0b' || bits[193:219])::INT - (bits[193]::INT << 27))
        WHEN msg_type = 27 THEN (('0b' || bits[63:79])::INT - (bits[63]::INT << 17))
    END / if(msg_type IN (17, 27), 600, 600000) AS lat,
    CASE
        WHEN msg_type IN (1, 2, 3, 9) THEN (('0b' || bits[62:89])::INT - (bits[62]::INT << 28))
        WHEN msg_type IN (18, 19) THEN (('0b' || bits[58:85])::INT - (bits[58]::INT << 28))
        WHEN msg_type IN (4, 11) THEN (('0b' || bits[80:107])::INT - (bits[80]::INT << 28))
        WHEN msg_type = 17 THEN (('0b' || bits[41:58])::INT - (bits[41]::INT << 18))
        WHEN msg_type = 21 THEN (('0b' || bits[165:192])::INT - (bits[165]::INT << 28))
        WHEN msg_type = 27 THEN (('0b' || bits[45:62])::INT - (bits[45]::INT << 18))
    END / if(msg_type IN (17, 27), 600, 600000) AS lon,
    CASE
        WHEN msg_type IN (1, 2, 3) THEN ('0b' || bits[51:60])::INT / 10
        WHEN msg_type = 9 THEN ('0b' || bits[51:60])::INT
        WHEN msg_type IN (18, 19) THEN ('0b' || bits[47:56])::INT / 10
        WHEN msg_type = 27 THEN ('0b' || bits[80:85])::INT
    END AS sog,
    CASE
        WHEN msg_type IN (1, 2, 3, 9) THEN ('0b' || bits[117:128])::INT / 10
        WHEN msg_type IN (18, 19) THEN ('0b' || bits[113:124])::INT / 10
        WHEN msg_type = 27 THEN ('0b' || bits[86:94])::INT
    END AS cog,
    CASE
        WHEN msg_type IN (1, 2, 3) THEN ('0b' || bits[138:143])::INT
        WHEN msg_type = 9 THEN ('0b' || bits[129:134])::INT
        WHEN msg_type IN (18, 19) THEN ('0b' || bits[134:139])::INT
        WHEN msg_type = 21 THEN ('0b' || bits[254:259])::INT
    END AS utc_second,
    CASE
        WHEN msg_type IN (1, 2, 3) THEN ('0b' || bits[39:42])::INT
        WHEN msg_type = 27 THEN ('0b' || bits[41:44])::INT
    END AS nav_status,
    if(msg_type IN (1, 2, 3), (('0b' || bits[43:50])::INT - (bits[43]::INT << 8)), NULL) AS rot_raw,
    CASE
        WHEN msg_type IN (1, 2, 3) THEN ('0b' || bits[129:137])::INT
        WHEN msg_type IN (18, 19) THEN ('0b' || bits[125:133])::INT
    END AS heading,
    if(msg_type = 9, ('0b' || bits[39:50])::INT, NULL) AS altitude,
    if(msg_type = 21, ('0b' || bits[39:43])::INT, NULL) AS aid_type,
    part AS part_no,
    CASE
        WHEN msg_type = 19 THEN rtrim(array_to_string(list_transform(range(144, 263, 6), lambda i:
            chr(('0b' || if(bits[i] = '0', '1', '') || bits[i:i + 5])::INT)), ''), '@ ')
        WHEN msg_type = 21 THEN rtrim(array_to_string(list_transform(range(44, 163, 6), lambda i:
            chr(('0b' || if(bits[i] = '0', '1', '') || bits[i:i + 5])::INT)), ''), '@ ')
        WHEN part = 0 THEN rtrim(array_to_string(list_transform(range(41, 160, 6), lambda i:
            chr(('0b' || if(bits[i] = '0', '1', '') || bits[i:i + 5])::INT)), ''), '@ ')
    END AS name,
    CASE
        WHEN msg_type = 19 THEN ('0b' || bits[264:271])::INT
        WHEN part = 1 THEN ('0b' || bits[41:48])::INT
    END AS ship_type,
    CASE
        WHEN part = 1 THEN rtrim(array_to_string(list_transform(range(91, 132, 6), lambda i:
            chr(('0b' || if(bits[i] = '0', '1', '') || bits[i:i + 5])::INT)), ''), '@ ')
    END AS callsign,
    CASE WHEN t[1] BETWEEN 1970 AND 9999 AND t[4] < 24 AND t[5] < 60 AND t[6] < 60
        THEN epoch(try(make_date(t[1], t[2], t[3])))::BIGINT + 3600 * t[4] + 60 * t[5] + t[6]
    END AS station_s
FROM dated
