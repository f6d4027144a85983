-- Model named by each header's own instrument (over heads_decoded).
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
)
SELECT path, instrument, regexp_replace(instrument, '[0-9]', '', 'g') AS instrument_code, mt.machine_type
FROM hdr LEFT JOIN mt ON mt.code = regexp_replace(instrument, '[0-9]', '', 'g')
WHERE instrument IS NOT NULL
