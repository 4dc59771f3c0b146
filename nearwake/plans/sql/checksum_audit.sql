-- Per file, lines by the state of their checksum.
WITH framed AS (
    SELECT file, status,
        regexp_extract(line, '^[^!]*!([^*]*)\*([0-9A-Fa-f]{2})', ['body', 'stated']) AS frame
    FROM sentences
), checked AS (
    SELECT file, status,
        ('0x' || nullif(frame.stated, ''))::INT = coalesce(list_bit_xor(list_transform(
            regexp_extract_all(hex(frame.body), '..'), lambda b: ('0x' || b)::INT)), 0) AS good
    FROM framed
)
SELECT file, count(*) FILTER (good) AS n_good, count(*) FILTER (NOT good) AS n_wrong,
    count(*) FILTER (good IS NULL) AS n_unchecked,
    count(*) FILTER (NOT good AND status = 'ok') AS n_wrong_decoded
FROM checked GROUP BY file
