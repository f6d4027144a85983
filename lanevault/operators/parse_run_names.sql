-- Every listed folder name parsed as a run name, first error wins.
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
), seg AS (
    SELECT name, string_split(name, '_') AS s FROM names
), p AS (
    SELECT name, len(s) AS n, s[2] AS s1, s[3] AS s2, s[4] AS s3,
           CASE length(s[1])
               WHEN 8 THEN substr(s[1], 1, 4) || '-' || substr(s[1], 5, 2) || '-' || substr(s[1], 7, 2)
               WHEN 6 THEN '20' || substr(s[1], 1, 2) || '-' || substr(s[1], 3, 2) || '-' || substr(s[1], 5, 2)
           END AS d,
           regexp_replace(s[2], '[0-9]', '', 'g') AS code
    FROM seg
), e AS (
    SELECT p.*, mt.machine_type AS model,
           CASE WHEN d IS NULL THEN 'bad_date'
                WHEN s1 IS NULL THEN 'too_few_parts'
                WHEN mt.machine_type IS NULL THEN 'unknown_instrument'
                WHEN s2 IS NULL THEN 'too_few_parts'
                WHEN NOT regexp_full_match(s2, '[0-9]+') THEN 'bad_run_number'
                WHEN s3 IS NULL THEN 'too_few_parts'
                WHEN n > 4 THEN 'extra_parts'
           END AS parse_error
    FROM p LEFT JOIN mt ON mt.code = p.code
)
SELECT name,
       CASE WHEN parse_error IS NULL THEN d END AS run_date,
       CASE WHEN parse_error IS NULL THEN try_strptime(d, '%Y-%m-%d')::DATE END AS run_day,
       CASE WHEN parse_error IS NULL THEN s1 END AS instrument,
       CASE WHEN parse_error IS NULL THEN code END AS instrument_code,
       CASE WHEN parse_error IS NULL THEN model END AS machine_type,
       CASE WHEN parse_error IS NULL THEN regexp_replace(s2, '^0+([0-9])', '\1') END AS run_number,
       CASE WHEN parse_error IS NULL THEN
           CASE WHEN code IN ('D', 'A', 'NB', 'LH', 'SH') THEN substr(s3, 2) ELSE s3 END
       END AS flowcell_id,
       parse_error
FROM e
