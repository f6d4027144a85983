-- One catalog row per listed FASTQ path (over heads_decoded).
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
), lc AS (
    SELECT path, header_line, read_error FROM (
        SELECT *, row_number() OVER (PARTITION BY path ORDER BY captured_at DESC, head_gz IS NULL, head_gz) AS rn
        FROM heads_decoded
    ) WHERE rn = 1
), hw AS (
    SELECT path, read_error,
           regexp_replace(header_line, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS line
    FROM lc
), hb AS (
    SELECT *, CASE WHEN read_error IS NULL AND starts_with(line, '@') THEN substr(line, 2) END AS body FROM hw
), hs AS (
    SELECT *,
           CASE WHEN position(' ' IN body) > 0 THEN substr(body, 1, position(' ' IN body) - 1) ELSE body END AS w1,
           CASE WHEN body IS NULL THEN NULL WHEN position(' ' IN body) > 0 THEN substr(body, position(' ' IN body) + 1) ELSE '' END AS w2
    FROM hb
), hf AS (
    SELECT path, read_error, line,
           string_split(w1, ':')[1] AS instrument, string_split(w1, ':')[2] AS run_number,
           string_split(w1, ':')[3] AS flowcell_id, string_split(w1, ':')[4] AS lane,
           string_split(w2, ':')[1] AS read, string_split(w2, ':')[2] AS is_filtered,
           string_split(w2, ':')[3] AS control_number, string_split(w2, ':')[4] AS index_reads
    FROM hs
), hdr AS (
    SELECT *,
           instrument || '_' || run_number || '_' || flowcell_id || '_' || lane AS fastq_id,
           CASE WHEN read_error IS NOT NULL THEN read_error
                WHEN NOT starts_with(line, '@') THEN 'not_fastq_header'
                WHEN instrument IS NULL OR run_number IS NULL OR flowcell_id IS NULL OR lane IS NULL
                  OR read IS NULL OR is_filtered IS NULL OR control_number IS NULL OR index_reads IS NULL THEN 'incomplete_header'
           END AS header_error
    FROM hf
), allpaths AS (
    SELECT DISTINCT path FROM fs_entries WHERE NOT is_dir AND contains(regexp_extract(path, '[^/]*$'), 'fastq')
), comps AS (
    SELECT path, unnest(string_split(path, '/')) AS comp, unnest(generate_series(1, len(string_split(path, '/')))) AS i
    FROM allpaths
), located AS (
    SELECT path, min(i) AS i FROM comps
    JOIN mt ON mt.code = regexp_replace(string_split(comp, '_')[2], '[0-9]', '', 'g')
    WHERE len(string_split(comp, '_')) >= 4
      AND regexp_full_match(string_split(comp, '_')[1], '[0-9]+')
      AND regexp_full_match(string_split(comp, '_')[3], '[0-9]+')
    GROUP BY path
), runs AS (
    SELECT allpaths.path, string_split(allpaths.path, '/')[located.i] AS run_name
    FROM allpaths LEFT JOIN located USING (path)
), rp AS (
    SELECT runs.path, runs.run_name, code, mt.machine_type, s[2] AS f_instrument,
           regexp_replace(s[3], '^0+([0-9])', '\1') AS f_run_number,
           CASE length(s[1])
               WHEN 8 THEN substr(s[1], 1, 4) || '-' || substr(s[1], 5, 2) || '-' || substr(s[1], 7, 2)
               WHEN 6 THEN '20' || substr(s[1], 1, 2) || '-' || substr(s[1], 3, 2) || '-' || substr(s[1], 5, 2)
           END AS run_date,
           CASE WHEN code IN ('D', 'A', 'NB', 'LH', 'SH') THEN substr(s[4], 2) ELSE s[4] END AS f_flowcell_id,
           CASE WHEN length(s[1]) NOT IN (6, 8) THEN 'bad_date'
                WHEN s[2] IS NULL THEN 'too_few_parts'
                WHEN mt.machine_type IS NULL THEN 'unknown_instrument'
                WHEN s[3] IS NULL THEN 'too_few_parts'
                WHEN NOT regexp_full_match(s[3], '[0-9]+') THEN 'bad_run_number'
                WHEN s[4] IS NULL THEN 'too_few_parts'
                WHEN len(s) > 4 THEN 'extra_parts'
           END AS run_error
    FROM (SELECT *, string_split(run_name, '_') AS s, regexp_replace(string_split(run_name, '_')[2], '[0-9]', '', 'g') AS code FROM runs) runs
    LEFT JOIN mt USING (code)
), cat AS (
    SELECT rp.*, hdr.path IS NOT NULL AS captured, hdr.header_error, hdr.instrument, hdr.run_number, hdr.flowcell_id,
           hdr.lane, hdr.read, hdr.index_reads, hdr.fastq_id,
           hm.machine_type AS header_machine_type,
           regexp_matches(regexp_extract(rp.path, '[^/]*$'), '^Undetermined_S0_(L00([1-8])_)?([RI])([12])_001(?s:.)fastq(?s:.)gz') AS name_ok,
           nullif(regexp_extract(regexp_extract(rp.path, '[^/]*$'), '^Undetermined_S0_(L00([1-8])_)?', 2), '') AS name_lane,
           regexp_extract(regexp_extract(rp.path, '[^/]*$'), '^Undetermined_S0_(L00[1-8]_)?([RI])', 2) AS name_roi,
           regexp_extract(regexp_extract(rp.path, '[^/]*$'), '^Undetermined_S0_(L00[1-8]_)?[RI]([12])', 2) AS name_read
    FROM rp LEFT JOIN hdr ON hdr.path = rp.path
    LEFT JOIN mt hm ON hm.code = regexp_replace(hdr.instrument, '[0-9]', '', 'g')
), cat2 AS (
    SELECT *,
           CASE WHEN NOT captured THEN 'not_captured'
                WHEN header_error IS NOT NULL THEN header_error
                WHEN run_name IS NULL THEN 'run_name_not_found'
                WHEN run_error IS NOT NULL THEN run_error
                WHEN NOT name_ok THEN 'bad_file_name'
           END AS parse_error,
           captured AND header_error IS NULL AND run_name IS NOT NULL AND run_error IS NULL AND name_ok AS checkable,
           coalesce(run_number = f_run_number, false) AS run_check,
           coalesce(instrument = f_instrument, false) AS instrument_check,
           coalesce(flowcell_id = f_flowcell_id, false) AS flowcell_check,
           name_lane IS NULL OR coalesce(lane = name_lane, false) AS lane_check,
           coalesce(read = name_read, false) AS read_check
    FROM cat
)
SELECT path, run_name,
       CASE WHEN run_error IS NULL THEN run_date END AS run_date,
       CASE WHEN run_error IS NULL THEN code END AS instrument_code,
       CASE WHEN run_error IS NULL THEN machine_type END AS machine_type,
       fastq_id, header_machine_type,
       CASE WHEN name_ok THEN name_lane END AS name_lane,
       CASE WHEN name_ok THEN name_roi END AS read_or_index,
       CASE WHEN name_ok THEN name_read END AS read,
       parse_error
FROM cat2
