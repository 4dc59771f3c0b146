-- Every line of a log with its fields, stamp, receive time and status.
WITH split AS (
    SELECT *, string_split(line, ',') AS fields FROM log_lines WHERE suffix(file, '.txt')
), parts AS (
    SELECT *,
        if(fields[1] <> '' AND fields[1][1] <> '!', fields[1][1:17], NULL) AS own_stamp,
        fields[6] AS payload,
        nullif(fields[7][1], '') AS fill,
        6 * length(fields[6]) AS n_bits,
        ascii(fields[6]) - 48 AS msg_type
    FROM split
), assessed AS (
    SELECT *,
        last_value(own_stamp IGNORE NULLS) OVER (PARTITION BY file ORDER BY line_no) AS stamp,
        CASE
            WHEN line = '' THEN 'empty_line'
            WHEN len(fields) < 7 THEN 'few_fields'
            WHEN fields[1] = '' OR fields[7] = '' THEN 'empty_field'
            WHEN fill <> '0' THEN 'nonzero_fill'
            WHEN NOT regexp_full_match(payload, '[0-W`-w]*') THEN 'bad_character'
            WHEN n_bits < 38 THEN 'short_header'
            WHEN msg_type NOT BETWEEN 1 AND 27 THEN 'unknown_type'
            WHEN msg_type IN (1, 2, 3, 4, 9, 11, 18) AND n_bits <> 168
                OR msg_type = 5 AND n_bits < 424
                OR msg_type = 17 AND n_bits NOT BETWEEN 80 AND 816
                OR msg_type = 19 AND n_bits <> 312
                OR msg_type = 21 AND n_bits NOT BETWEEN 272 AND 360
                OR msg_type = 24 AND n_bits NOT BETWEEN 160 AND 168
                OR msg_type = 27 AND n_bits <> 96 THEN 'wrong_length'
        END AS reason
    FROM parts
)
SELECT *,
    ltrim(regexp_replace(stamp, '[^0-9]', '', 'g'), '0') AS digits,
    if(length(digits) >= 10, digits[1:10], NULL)::BIGINT AS rx_s,
    CASE
        WHEN reason IS NULL THEN 'ok'
        WHEN reason IN ('empty_line', 'few_fields', 'empty_field') THEN 'malformed'
        WHEN reason = 'nonzero_fill' THEN reason
        ELSE 'bad_payload'
    END AS status
FROM assessed
