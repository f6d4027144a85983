-- Archive folders that are empty or lack their manifest.
WITH dirs AS (
    SELECT DISTINCT path AS archive_path, regexp_extract(path, '[^/]*$') AS n
    FROM fs_entries WHERE is_dir AND regexp_full_match(path, '/archive/[^/]+')
), inside AS (
    SELECT DISTINCT path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS parent, regexp_extract(path, '[^/]*$') AS file_name
    FROM fs_entries WHERE NOT is_dir
), per AS (
    SELECT d.archive_path, count(i.path) AS files, coalesce(bool_or(i.file_name = d.n || '.md5'), false) AS has_manifest
    FROM dirs d LEFT JOIN inside i ON i.parent = d.archive_path
    GROUP BY d.archive_path
)
SELECT archive_path, files, CASE WHEN files = 0 THEN 'empty' ELSE 'no_manifest' END AS reason
FROM per WHERE files = 0 OR NOT has_manifest
