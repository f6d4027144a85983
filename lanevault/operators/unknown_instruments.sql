-- Instrument codes of run-shaped folder names missing from the machine table.
WITH first_line AS (
    SELECT min(line_no) AS n FROM machine_type_lines
), cells AS (
    SELECT line_no, string_split(line, chr(9)) AS c FROM machine_type_lines
), usable AS (
    SELECT line_no,
           regexp_replace(c[1], '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS code,
           regexp_replace(c[2], '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS mtype
    FROM cells
    WHERE len(c) >= 2
      AND NOT (line_no = (SELECT n FROM first_line) AND lower(c[1]) IN ('instrument_code', 'code'))
), mt AS (
    SELECT code, arg_max(mtype, line_no) AS machine_type
    FROM usable WHERE code <> '' AND mtype <> '' GROUP BY code
), names AS (
    SELECT DISTINCT regexp_extract(path, '[^/]*$') AS name FROM fs_entries WHERE is_dir
), shaped AS (
    SELECT name, regexp_replace(string_split(name, '_')[2], '[0-9]', '', 'g') AS instrument_code
    FROM names
    WHERE len(string_split(name, '_')) >= 4
      AND regexp_full_match(string_split(name, '_')[1], '[0-9]+')
      AND regexp_full_match(string_split(name, '_')[3], '[0-9]+')
)
SELECT instrument_code, count(*) AS folders, min(name) AS example
FROM shaped WHERE instrument_code NOT IN (SELECT code FROM mt)
GROUP BY instrument_code
