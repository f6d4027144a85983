-- Current Undetermined-named files whose size is not above 500,000,000 bytes.
WITH cur AS (
    SELECT path,
           first(size_bytes ORDER BY listed_at DESC, size_bytes DESC NULLS LAST) AS size_bytes,
           first(is_dir ORDER BY listed_at DESC, size_bytes DESC NULLS LAST) AS is_dir
    FROM fs_entries GROUP BY path
)
SELECT path, size_bytes, 500000000::BIGINT AS min_file_size
FROM cur
WHERE NOT is_dir
  AND regexp_matches(regexp_extract(path, '[^/]*$'), '^Undetermined_S0_(L00[1-8]_)?[RI][12]_001(?s:.)fastq(?s:.)gz')
  AND (size_bytes IS NULL OR size_bytes <= 500000000)
