-- Exact distinct flow cells and run names per machine type.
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

), names_all AS (
    SELECT DISTINCT regexp_extract(path, '[^/]*$') AS name FROM fs_entries WHERE is_dir
), pn AS (
    SELECT name, s[2] AS instrument, code, mt.machine_type,
           CASE WHEN code IN ('D', 'A', 'NB', 'LH', 'SH') THEN substr(s[4], 2) ELSE s[4] END AS flowcell_id,
           regexp_replace(s[3], '^0+([0-9])', '\1') AS run_number,
           CASE WHEN length(s[1]) NOT IN (6, 8) THEN 'bad_date'
                WHEN s[2] IS NULL THEN 'too_few_parts'
                WHEN mt.machine_type IS NULL THEN 'unknown_instrument'
                WHEN s[3] IS NULL THEN 'too_few_parts'
                WHEN NOT regexp_full_match(s[3], '[0-9]+') THEN 'bad_run_number'
                WHEN s[4] IS NULL THEN 'too_few_parts'
                WHEN len(s) > 4 THEN 'extra_parts'
           END AS parse_error
    FROM (SELECT name, string_split(name, '_') AS s, regexp_replace(string_split(name, '_')[2], '[0-9]', '', 'g') AS code FROM names_all) n
    LEFT JOIN mt USING (code)
)
SELECT machine_type, count(DISTINCT flowcell_id) AS flowcells, count(*) AS runs
FROM pn WHERE parse_error IS NULL GROUP BY machine_type
