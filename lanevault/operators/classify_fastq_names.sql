-- Lane, read-or-index and read number of every listed file name.
WITH files AS (
    SELECT DISTINCT path FROM fs_entries WHERE NOT is_dir
), n AS (
    SELECT path, regexp_extract(path, '[^/]*$') AS file_name FROM files
), m AS (
    SELECT *, regexp_matches(file_name, '^Undetermined_S0_(L00([1-8])_)?([RI])([12])_001(?s:.)fastq(?s:.)gz') AS ok FROM n
)
SELECT path, file_name,
       CASE WHEN ok THEN nullif(regexp_extract(file_name, '^Undetermined_S0_(L00([1-8])_)?', 2), '') END AS name_lane,
       CASE WHEN ok THEN regexp_extract(file_name, '^Undetermined_S0_(L00([1-8])_)?', 1) = '' END AS laneless,
       CASE WHEN ok THEN regexp_extract(file_name, '^Undetermined_S0_(L00[1-8]_)?([RI])', 2) END AS read_or_index,
       CASE WHEN ok THEN regexp_extract(file_name, '^Undetermined_S0_(L00[1-8]_)?[RI]([12])', 2) END AS read,
       CASE WHEN NOT ok THEN 'bad_file_name' END AS name_error
FROM m
