-- Each lane R1 file under /seq/ with its first sighting and all sightings.
SELECT path,
       min(listed_at) AS first_listed_at,
       first(size_bytes ORDER BY listed_at ASC, size_bytes ASC NULLS LAST) AS first_size,
       count(*) AS sightings
FROM fs_entries
WHERE NOT is_dir AND starts_with(path, '/seq/')
  AND regexp_matches(regexp_extract(path, '[^/]*$'), '^Undetermined_S0_(L00[1-8]_)?R1_001(?s:.)fastq(?s:.)gz')
GROUP BY path
