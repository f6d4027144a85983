-- Archive folders mapped back to run and lane.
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
), dirs AS (
    SELECT DISTINCT path AS archive_path, regexp_extract(path, '[^/]*$') AS n
    FROM fs_entries WHERE is_dir AND regexp_full_match(path, '/archive/[^/]+')
), inside AS (
    SELECT DISTINCT path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS parent, regexp_extract(path, '[^/]*$') AS file_name
    FROM fs_entries WHERE NOT is_dir
), per AS (
    SELECT d.archive_path, d.n, count(i.path) AS files, coalesce(bool_or(i.file_name = d.n || '.md5'), false) AS has_manifest
    FROM dirs d LEFT JOIN inside i ON i.parent = d.archive_path
    GROUP BY d.archive_path, d.n
), named AS (
    SELECT *, regexp_extract(n, '^(.*)_L([0-9]{3,})$', 1) AS run_name,
           TRY_CAST(regexp_extract(n, '^(.*)_L([0-9]{3,})$', 2) AS INTEGER) AS lane
    FROM per WHERE regexp_matches(n, '_L[0-9]{3,}$')
), p AS (
    SELECT named.*, s, mt.machine_type,
           CASE length(s[1])
               WHEN 8 THEN substr(s[1], 1, 4) || '-' || substr(s[1], 5, 2) || '-' || substr(s[1], 7, 2)
               WHEN 6 THEN '20' || substr(s[1], 1, 2) || '-' || substr(s[1], 3, 2) || '-' || substr(s[1], 5, 2)
           END AS d,
           CASE WHEN length(s[1]) NOT IN (6, 8) THEN 'bad_date'
                WHEN s[2] IS NULL THEN 'too_few_parts'
                WHEN mt.machine_type IS NULL THEN 'unknown_instrument'
                WHEN s[3] IS NULL THEN 'too_few_parts'
                WHEN NOT regexp_full_match(s[3], '[0-9]+') THEN 'bad_run_number'
                WHEN s[4] IS NULL THEN 'too_few_parts'
                WHEN len(s) > 4 THEN 'extra_parts'
           END AS parse_error
    FROM (SELECT *, string_split(run_name, '_') AS s, regexp_replace(string_split(run_name, '_')[2], '[0-9]', '', 'g') AS code FROM named) named
    LEFT JOIN mt USING (code)
)
SELECT archive_path, run_name, lane, files, has_manifest, machine_type, try_strptime(d, '%Y-%m-%d')::DATE AS run_day
FROM p WHERE parse_error IS NULL
