-- Each line's stamp.
SELECT file, line_no, stamp FROM sentences
