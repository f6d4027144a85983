-- Archive files whose /seq/ source is missing or of another size.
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
), cur AS (
    SELECT path,
           first(size_bytes ORDER BY listed_at DESC, size_bytes DESC NULLS LAST) AS size_bytes,
           first(is_dir ORDER BY listed_at DESC, size_bytes DESC NULLS LAST) AS is_dir,
           first(modified_at ORDER BY listed_at DESC, size_bytes DESC NULLS LAST) AS modified_at
    FROM fs_entries GROUP BY path
), located AS (
    SELECT path, min(i) AS i
    FROM (
        SELECT path, unnest(string_split(path, '/')) AS comp,
               unnest(generate_series(1, len(string_split(path, '/')))) AS i
        FROM (SELECT DISTINCT path FROM fs_entries)
    ) c
    JOIN mt ON mt.code = regexp_replace(string_split(comp, '_')[2], '[0-9]', '', 'g')
    WHERE len(string_split(comp, '_')) >= 4
      AND regexp_full_match(string_split(comp, '_')[1], '[0-9]+')
      AND regexp_full_match(string_split(comp, '_')[3], '[0-9]+')
    GROUP BY path
), runs AS (
    SELECT path, string_split(path, '/')[i] AS run_name,
           array_to_string(string_split(path, '/')[1:i], '/') AS run_folder
    FROM located
), parsed AS (
    SELECT name, s[2] AS instrument, code, mt.machine_type,
           CASE length(s[1])
               WHEN 8 THEN substr(s[1], 1, 4) || '-' || substr(s[1], 5, 2) || '-' || substr(s[1], 7, 2)
               WHEN 6 THEN '20' || substr(s[1], 1, 2) || '-' || substr(s[1], 3, 2) || '-' || substr(s[1], 5, 2)
           END AS d,
           regexp_replace(s[3], '^0+([0-9])', '\1') AS run_number,
           CASE WHEN code IN ('D', 'A', 'NB', 'LH', 'SH') THEN substr(s[4], 2) ELSE s[4] END AS flowcell_id,
           CASE WHEN length(s[1]) NOT IN (6, 8) THEN 'bad_date'
                WHEN s[2] IS NULL THEN 'too_few_parts'
                WHEN mt.machine_type IS NULL THEN 'unknown_instrument'
                WHEN s[3] IS NULL THEN 'too_few_parts'
                WHEN NOT regexp_full_match(s[3], '[0-9]+') THEN 'bad_run_number'
                WHEN s[4] IS NULL THEN 'too_few_parts'
                WHEN len(s) > 4 THEN 'extra_parts'
           END AS parse_error
    FROM (
        SELECT name, string_split(name, '_') AS s, regexp_replace(string_split(name, '_')[2], '[0-9]', '', 'g') AS code
        FROM (SELECT DISTINCT run_name AS name FROM runs UNION SELECT DISTINCT regexp_extract(path, '[^/]*$') FROM fs_entries WHERE is_dir)
    ) n LEFT JOIN mt USING (code)
), named AS (
    SELECT path, regexp_extract(path, '[^/]*$') AS file_name,
           regexp_matches(regexp_extract(path, '[^/]*$'), '^Undetermined_S0_(L00([1-8])_)?([RI])([12])_001(?s:.)fastq(?s:.)gz') AS name_ok
    FROM (SELECT DISTINCT path FROM fs_entries)
), names AS (
    SELECT path, file_name, name_ok,
           CASE WHEN name_ok THEN nullif(regexp_extract(file_name, '^Undetermined_S0_(L00([1-8])_)?', 2), '') END AS name_lane,
           CASE WHEN name_ok THEN regexp_extract(file_name, '^Undetermined_S0_(L00[1-8]_)?([RI])', 2) END AS read_or_index,
           CASE WHEN name_ok THEN regexp_extract(file_name, '^Undetermined_S0_(L00[1-8]_)?[RI]([12])', 2) END AS read
    FROM named
)
, copies AS (
    SELECT path AS archive_file, size_bytes AS archive_bytes,
           regexp_extract(path, '^/archive/([^/]*_L([0-9]{3}))/([^/]+)$', 1) AS folder,
           regexp_extract(path, '^/archive/([^/]*_L([0-9]{3}))/([^/]+)$', 2) AS digits,
           regexp_extract(path, '^/archive/([^/]*_L([0-9]{3}))/([^/]+)$', 3) AS x
    FROM cur
    WHERE NOT is_dir AND regexp_matches(path, '^/archive/([^/]*_L([0-9]{3}))/([^/]+)$')
), c2 AS (
    SELECT *, substr(folder, 1, length(folder) - 5) AS r,
           replace(x, '_S0_L' || digits || '_', '_S0_') AS x2
    FROM copies WHERE x <> folder || '.md5'
), src AS (
    SELECT r.run_name, regexp_extract(cur.path, '[^/]*$') AS file_name,
           min(cur.path) AS path, first(cur.size_bytes ORDER BY cur.path) AS size_bytes
    FROM cur JOIN runs r USING (path)
    WHERE NOT cur.is_dir AND starts_with(cur.path, '/seq/')
    GROUP BY 1, 2
), m AS (
    SELECT c2.*, coalesce(s1.path, s2.path) AS source_path,
           CASE WHEN s1.path IS NOT NULL THEN s1.size_bytes ELSE s2.size_bytes END AS source_bytes
    FROM c2
    LEFT JOIN src s1 ON s1.run_name = c2.r AND s1.file_name = c2.x
    LEFT JOIN src s2 ON s2.run_name = c2.r AND s2.file_name = c2.x2
)
SELECT archive_file, source_path, archive_bytes, source_bytes,
       CASE WHEN source_path IS NULL THEN 'no_source' ELSE 'size_differs' END AS problem
FROM m
WHERE source_path IS NULL OR archive_bytes IS DISTINCT FROM source_bytes
