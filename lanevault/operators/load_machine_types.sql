-- Instrument-code dimension from raw TSV lines (cells split at tabs; the
-- data holds no quoted cells). Last usable line per code wins; bundled
-- rows when nothing is usable.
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
), loaded AS (
    SELECT code AS instrument_code, arg_max(mtype, line_no) AS machine_type, 'loaded' AS source
    FROM usable WHERE code <> '' AND mtype <> ''
    GROUP BY code
), bundled(instrument_code, machine_type, source) AS (
    VALUES ('VH', 'Illumina-NextSeq', 'bundled'), ('D', 'Illumina-HiSeq', 'bundled'),
           ('M', 'Illumina-MiSeq', 'bundled'), ('A', 'Illumina-NovaSeq', 'bundled'),
           ('NB', 'Illumina-MiniSeq', 'bundled'), ('LH', 'Illumina-NovaSeqX', 'bundled'),
           ('SH', 'Illumina-MiSeq', 'bundled')
)
SELECT * FROM loaded
UNION ALL
SELECT * FROM bundled WHERE NOT EXISTS (SELECT 1 FROM loaded)
