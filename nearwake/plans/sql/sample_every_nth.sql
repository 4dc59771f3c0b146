-- Every tenth line.
SELECT * FROM tenth_lines
