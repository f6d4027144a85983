-- The ten run folders with the most distinct listed files (ties by folder name).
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
), files AS (
    SELECT DISTINCT path FROM fs_entries WHERE NOT is_dir
), comps AS (
    SELECT path, unnest(string_split(path, '/')) AS comp, unnest(generate_series(1, len(string_split(path, '/')))) AS i FROM files
), located AS (
    SELECT path, min(i) AS i FROM comps
    JOIN mt ON mt.code = regexp_replace(string_split(comp, '_')[2], '[0-9]', '', 'g')
    WHERE len(string_split(comp, '_')) >= 4
      AND regexp_full_match(string_split(comp, '_')[1], '[0-9]+')
      AND regexp_full_match(string_split(comp, '_')[3], '[0-9]+')
    GROUP BY path
)
SELECT array_to_string(string_split(path, '/')[1:i], '/') AS run_folder, count(*) AS files_estimate
FROM located GROUP BY 1 ORDER BY files_estimate DESC, run_folder ASC LIMIT 10
