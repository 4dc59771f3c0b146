-- The lines of encounter text files that parse.
SELECT file, line_no, label, label::BIGINT AS batch_label, v.t::BIGINT AS minute_s,
    v.y::DOUBLE AS lat, v.x::DOUBLE AS lon, v.a::BIGINT AS mmsi1, v.b::BIGINT AS mmsi2,
    v.d::DOUBLE AS distance_m
FROM (
    SELECT *,
        nullif(regexp_extract(file, '/flags([0-9]{1,9})/part-00000$', 1), '') AS label,
        regexp_extract(
            trim(line, ' '),
            replace(replace('^Row\(time=I, y=F, x=F, mmsi1=I, mmsi2=I, distance=F\)$',
                'I', '([0-9]{1,18})L?'), 'F', '(-?[0-9]+(?:\.[0-9]+)?(?:e[-+]?[0-9]{1,2})?)'),
            ['t', 'y', 'x', 'a', 'b', 'd']
        ) AS found,
        if(found['t'] <> '', found, NULL) AS v
    FROM flag_lines
)
WHERE label IS NOT NULL AND v IS NOT NULL
