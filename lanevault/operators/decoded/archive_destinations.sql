-- Archive folder and manifest each request would write.
-- Over heads_decoded(path, captured_at, head_gz, header_line, read_error).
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
), files AS (
    SELECT DISTINCT path FROM fs_entries WHERE NOT is_dir
), dirs AS (
    SELECT DISTINCT path FROM fs_entries WHERE is_dir
), anypath AS (
    SELECT DISTINCT path FROM fs_entries
), cur AS (
    SELECT path, first(size_bytes ORDER BY listed_at DESC, size_bytes DESC NULLS LAST) AS size_bytes,
           first(is_dir ORDER BY listed_at DESC, size_bytes DESC NULLS LAST) AS is_dir
    FROM fs_entries GROUP BY path
), req AS (
    SELECT request_id, r1_path, dest_dir, sample_sheet_path,
           coalesce(has_index, true) AS has_index, coalesce(min_file_size, 500000000) AS min_file_size,
           coalesce(allow_check_failures, false) AS lenient,
           regexp_extract(r1_path, '[^/]*$') AS name, regexp_extract(r1_path, '^(.*)/[^/]*$', 1) AS folder,
           (SELECT lane FROM hdr WHERE hdr.path = archive_requests.r1_path) AS r1_lane
    FROM archive_requests
), req2 AS (
    SELECT *,
           CASE WHEN NOT regexp_matches(name, 'R1_001(?s:.)fastq') THEN 'not_r1'
                WHEN r1_lane IS NULL AND contains(name, '_L') THEN 'r1_header_missing' END AS expand_error,
           'L00' || r1_lane || '_R1_001' AS ending
    FROM req
), roles AS (
    SELECT *, unnest(CASE WHEN expand_error IS NOT NULL THEN ['R1'] WHEN has_index THEN ['R1', 'R2', 'I1', 'I2'] ELSE ['R1', 'R2'] END) AS role,
           unnest(generate_series(0, CASE WHEN expand_error IS NOT NULL THEN 0 WHEN has_index THEN 3 ELSE 1 END)) AS ordinal
    FROM req2
), members AS (
    SELECT *,
           CASE WHEN ordinal = 0 THEN r1_path
                WHEN NOT contains(name, '_L') THEN folder || '/' || replace(name, 'R1', role)
                WHEN length(name) >= length(ending) + 9
                     AND substr(name, length(name) - 8 - length(ending), length(ending)) = ending
                     AND substr(name, length(name) - 7, 5) = 'fastq' AND substr(name, length(name) - 1, 2) = 'gz'
                THEN folder || '/' || substr(name, 1, length(name) - 15) || role || substr(name, length(name) - 12)
                ELSE r1_path
           END AS path
    FROM roles
), mpaths AS (
    SELECT DISTINCT path FROM members
), comps AS (
    SELECT path, unnest(string_split(path, '/')) AS comp, unnest(generate_series(1, len(string_split(path, '/')))) AS i
    FROM mpaths
), located AS (
    SELECT path, min(i) AS i FROM comps
    JOIN mt ON mt.code = regexp_replace(string_split(comp, '_')[2], '[0-9]', '', 'g')
    WHERE len(string_split(comp, '_')) >= 4
      AND regexp_full_match(string_split(comp, '_')[1], '[0-9]+')
      AND regexp_full_match(string_split(comp, '_')[3], '[0-9]+')
    GROUP BY path
), runs AS (
    SELECT mpaths.path, string_split(mpaths.path, '/')[located.i] AS run_name
    FROM mpaths LEFT JOIN located USING (path)
), rp AS (
    SELECT runs.path, runs.run_name, s[2] AS f_instrument, regexp_replace(s[3], '^0+([0-9])', '\1') AS f_run_number,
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
           regexp_matches(regexp_extract(rp.path, '[^/]*$'), '^Undetermined_S0_(L00([1-8])_)?([RI])([12])_001(?s:.)fastq(?s:.)gz') AS name_ok,
           nullif(regexp_extract(regexp_extract(rp.path, '[^/]*$'), '^Undetermined_S0_(L00([1-8])_)?', 2), '') AS name_lane,
           regexp_extract(regexp_extract(rp.path, '[^/]*$'), '^Undetermined_S0_(L00[1-8]_)?[RI]([12])', 2) AS name_read
    FROM rp LEFT JOIN hdr ON hdr.path = rp.path
), cat2 AS (
    SELECT *,
           CASE WHEN NOT captured THEN 'not_captured'
                WHEN header_error IS NOT NULL THEN header_error
                WHEN run_name IS NULL THEN 'run_name_not_found'
                WHEN run_error IS NOT NULL THEN run_error
                WHEN NOT name_ok THEN 'bad_file_name'
           END AS parse_error,
           CASE WHEN captured AND header_error IS NULL AND run_name IS NOT NULL AND run_error IS NULL AND name_ok THEN
               coalesce(run_number = f_run_number, false) AND coalesce(instrument = f_instrument, false)
               AND coalesce(flowcell_id = f_flowcell_id, false)
               AND (name_lane IS NULL OR coalesce(lane = name_lane, false)) AND coalesce(read = name_read, false)
           END AS all_match
    FROM cat
), mf AS (
    SELECT m.request_id, m.ordinal, m.path, m.r1_path, m.expand_error, m.min_file_size,
           CASE WHEN m.path NOT IN (SELECT path FROM files) THEN 'missing_file' ELSE c.parse_error END AS e,
           coalesce(c.all_match, false) AS member_match,
           coalesce(cur.size_bytes > m.min_file_size AND NOT cur.is_dir, false) AS size_ok,
           coalesce(h.header_error IS NULL AND length(h.index_reads) > 2, false) AS barcoded,
           h.header_error AS h_err, h.run_number, h.instrument, h.flowcell_id
    FROM members m
    LEFT JOIN cat2 c ON c.path = m.path
    LEFT JOIN cur ON cur.path = m.path
    LEFT JOIN hdr h ON h.path = m.path
), r1h AS (
    SELECT path AS r1_path, run_number AS r1_run, instrument AS r1_inst, flowcell_id AS r1_fc FROM hdr WHERE header_error IS NULL
), summary AS (
    SELECT request_id, bool_and(member_match) AS all_match, bool_and(size_ok) AS all_large, bool_and(barcoded) AS all_barcoded,
           NOT bool_or(coalesce(ordinal > 0 AND h_err IS NULL AND r1h.r1_path IS NOT NULL
               AND (run_number <> r1_run OR instrument <> r1_inst OR flowcell_id <> r1_fc), false)) AS all_same_run
    FROM mf LEFT JOIN r1h USING (r1_path)
    WHERE expand_error IS NULL
    GROUP BY request_id
), errs AS (
    SELECT request_id,
           max(e) FILTER (WHERE ordinal = 0) AS r1_error,
           first(e ORDER BY ordinal) FILTER (WHERE ordinal > 0 AND e IS NOT NULL) AS companion_error,
           bool_or(ordinal > 0 AND path = r1_path AND expand_error IS NULL) AS collapsed
    FROM mf GROUP BY request_id
), dest AS (
    SELECT req.request_id,
           CASE WHEN req.r1_path IN (SELECT path FROM anypath) THEN
               rtrim(req.dest_dir, '/') || '/' || runs.run_name || '_L' || lpad(req.r1_lane, CAST(greatest(3, length(req.r1_lane)) AS INTEGER), '0')
           END AS archive_path
    FROM req LEFT JOIN runs ON runs.path = req.r1_path
)
SELECT req.request_id,
       CASE WHEN req.r1_path IN (SELECT path FROM anypath) THEN runs.run_name || '_L' || lpad(req.r1_lane, CAST(greatest(3, length(req.r1_lane)) AS INTEGER), '0') END AS folder_name,
       dest.archive_path,
       CASE WHEN req.r1_path IN (SELECT path FROM anypath) THEN runs.run_name || '_L' || lpad(req.r1_lane, CAST(greatest(3, length(req.r1_lane)) AS INTEGER), '0') || '.md5' END AS manifest_name
FROM req LEFT JOIN runs ON runs.path = req.r1_path JOIN dest USING (request_id)
