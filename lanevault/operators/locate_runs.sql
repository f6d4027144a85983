-- The outermost run-shaped component of every listed path.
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
    SELECT DISTINCT code FROM usable WHERE code <> '' AND mtype <> ''
), paths AS (
    SELECT DISTINCT path FROM fs_entries
), comps AS (
    SELECT path, unnest(string_split(path, '/')) AS comp,
           unnest(generate_series(1, len(string_split(path, '/')))) AS i
    FROM paths
), cands AS (
    SELECT path, i, comp, string_split(comp, '_') AS s FROM comps
), hits AS (
    SELECT path, min(i) AS i
    FROM cands JOIN mt ON mt.code = regexp_replace(s[2], '[0-9]', '', 'g')
    WHERE len(s) >= 4 AND regexp_full_match(s[1], '[0-9]+') AND regexp_full_match(s[3], '[0-9]+')
    GROUP BY path
)
SELECT paths.path,
       string_split(paths.path, '/')[hits.i] AS run_name,
       CASE WHEN hits.i IS NOT NULL THEN array_to_string(string_split(paths.path, '/')[1:hits.i], '/') END AS run_folder
FROM paths LEFT JOIN hits ON hits.path = paths.path
